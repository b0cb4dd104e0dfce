-- uses: log_requests, address_cities, holding_blocks, current_blocks
WITH updated AS (
    SELECT address, arg_max_null(geoname_id, prefix_len) AS geoname_id
    FROM holding_blocks JOIN current_blocks USING (network)
    GROUP BY address
)
SELECT address_cities.geoname_id AS old_geoname_id, updated.geoname_id AS new_geoname_id,
    count(DISTINCT address) AS addresses, count(*) AS requests
FROM log_requests LEFT JOIN address_cities USING (address) LEFT JOIN updated USING (address)
WHERE address_cities.geoname_id IS DISTINCT FROM updated.geoname_id
GROUP BY ALL
