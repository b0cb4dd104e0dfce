-- uses: log_requests, address_cities
SELECT log_requests.*, geoname_id, country_iso_code, time_zone
FROM log_requests JOIN address_cities USING (address) JOIN geo_locations USING (geoname_id)
WHERE date IS NOT NULL AND cik IS NOT NULL
