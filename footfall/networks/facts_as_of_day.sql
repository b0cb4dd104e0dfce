-- uses: normalised_requests, holding_blocks, block_history
WITH daily_cities AS (
    SELECT address, date, arg_max_null(geoname_id, prefix_len) AS geoname_id
    FROM (SELECT DISTINCT address, date FROM normalised_requests)
    JOIN holding_blocks USING (address) JOIN block_history USING (network)
    WHERE coalesce(valid_from <= date, true) AND coalesce(date < valid_to, true)
    GROUP BY ALL
)
SELECT geoname_id, cik, count(*) AS count, date, country_iso_code
FROM normalised_requests JOIN daily_cities USING (address, date) JOIN geo_locations USING (geoname_id)
GROUP BY ALL
