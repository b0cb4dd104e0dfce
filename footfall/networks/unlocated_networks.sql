-- uses: log_requests, address_numbers, address_cities
WITH networks AS (
    SELECT (number // 16777216) || '.' || (number // 65536 % 256) || '.0.0/16' AS network, count(*) AS requests,
        count(*) FILTER (geoname_id IS NULL) AS lost_requests,
        count(DISTINCT address) FILTER (geoname_id IS NULL) AS lost_addresses
    FROM log_requests JOIN address_numbers USING (address) LEFT JOIN address_cities USING (address)
    GROUP BY 1
)
SELECT *, lost_requests / requests AS lost_share, (rank() OVER (ORDER BY lost_requests DESC))::INTEGER AS rank
FROM networks
WHERE lost_requests > 0
