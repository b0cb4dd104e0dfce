-- uses: address_numbers, address_cities
WITH callers AS (
    SELECT ip, CASE WHEN ip IN (SELECT address FROM address_numbers) THEN ip ELSE left(ip, -4) || '.0' END AS address,
        count(*) AS requests
    FROM access_log
    WHERE ip IS NOT NULL
    GROUP BY ip
)
SELECT ip, address, network, geoname_id,
    CASE WHEN number IS NULL THEN 'bad_address' WHEN network IS NULL THEN 'no_block'
        WHEN geoname_id IS NULL THEN 'no_city' ELSE 'located' END AS status,
    requests
FROM callers LEFT JOIN address_numbers USING (address) LEFT JOIN address_cities USING (address)
