-- uses: normalised_requests, address_cities
SELECT geoname_id, cik, date, count(*) AS count
FROM normalised_requests JOIN address_cities USING (address)
WHERE geoname_id IS NOT NULL
GROUP BY ALL
