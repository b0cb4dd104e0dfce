-- uses: counted_requests, robot_days
SELECT cik, country_iso_code, count(*) AS total, count(declared) AS robot_requests,
    count(*) FILTER (declared IS NULL) AS human_requests, count(DISTINCT ip) FILTER (declared IS NULL) AS human_visitors
FROM counted_requests LEFT JOIN robot_days USING (ip, date)
GROUP BY ALL
