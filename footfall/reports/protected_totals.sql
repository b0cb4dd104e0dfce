-- uses: counted_requests
WITH by_city AS (
    SELECT cik, date_trunc('quarter', date)::DATE AS quarter, country_iso_code, geoname_id, address,
        count(DISTINCT address) OVER (PARTITION BY cik, quarter, geoname_id) >= 5 AS in_city
    FROM counted_requests
),
by_country AS (
    SELECT *, count(DISTINCT address) OVER (PARTITION BY cik, quarter, country_iso_code) >= 5 AS in_country
    FROM by_city WHERE NOT in_city
),
placed AS (
    SELECT cik, quarter, 'city' AS level, country_iso_code, geoname_id, address FROM by_city WHERE in_city
    UNION ALL SELECT cik, quarter, 'country', country_iso_code, NULL, address FROM by_country WHERE in_country
    UNION ALL SELECT cik, quarter, 'world', NULL, NULL, address FROM by_country WHERE NOT in_country
)
SELECT cik, quarter, level, country_iso_code, geoname_id, count(*) AS requests, count(DISTINCT address) AS addresses
FROM placed GROUP BY ALL HAVING addresses >= 5
