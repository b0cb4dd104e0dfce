-- uses: log_requests, address_numbers, address_cities
WITH outcomes AS (
    SELECT file_name, CASE
        WHEN date IS NULL THEN 1 WHEN cik IS NULL THEN 2 WHEN number IS NULL THEN 3 WHEN network IS NULL THEN 4
        WHEN geoname_id IS NULL THEN 5 WHEN geoname_id NOT IN (SELECT geoname_id FROM geo_locations) THEN 6 ELSE 7
    END AS outcome
    FROM log_requests LEFT JOIN address_numbers USING (address) LEFT JOIN address_cities USING (address)
)
SELECT file_name, count(*) AS log_rows, count(*) FILTER (outcome = 1) AS no_day,
    count(*) FILTER (outcome = 2) AS no_company, count(*) FILTER (outcome = 3) AS bad_address,
    count(*) FILTER (outcome = 4) AS no_block, count(*) FILTER (outcome = 5) AS no_city,
    count(*) FILTER (outcome = 6) AS unknown_city, count(*) FILTER (outcome = 7) AS counted
FROM outcomes
GROUP BY ALL
