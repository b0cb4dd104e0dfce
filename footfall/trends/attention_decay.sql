-- uses: log_requests
SELECT accession, min(date) AS first_date, count(*) AS requests, count(*) FILTER (age <= 6) AS first_week_requests,
    list(age ORDER BY age)[(count(*) + 1) // 2] AS half_days, max(age) AS last_age
FROM (
    SELECT accession, date, (date - min(date) OVER (PARTITION BY accession))::INTEGER AS age
    FROM log_requests
    WHERE date IS NOT NULL AND accession IS NOT NULL AND is_crawler IS NOT TRUE
)
GROUP BY accession
