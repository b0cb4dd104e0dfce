-- uses: counted_requests
SELECT geoname_id, cik, count(*) AS count, date, country_iso_code FROM counted_requests GROUP BY ALL
