-- uses: parsed_requests, address_cities
SELECT geoname_id, cik, count(*) AS count, date, country_iso_code, file_name, issued_at
FROM parsed_requests JOIN address_cities USING (address) JOIN geo_locations USING (geoname_id)
WHERE issued_at IS NOT NULL AND date IS NOT NULL AND cik IS NOT NULL
GROUP BY ALL
