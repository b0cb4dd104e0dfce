-- uses: counted_requests
SELECT geoname_id, cik, count(*) AS count,
    CASE WHEN date - requested_at::DATE BETWEEN 1 AND 30 THEN requested_at::DATE ELSE date END AS date,
    country_iso_code
FROM counted_requests
GROUP BY ALL
