-- uses: log_requests
WITH readers AS (
    SELECT cik, ip, date, date_trunc('month', min(date) OVER (PARTITION BY cik, ip))::DATE AS cohort
    FROM log_requests
    WHERE date IS NOT NULL AND ip IS NOT NULL AND cik IS NOT NULL
), counts AS (
    SELECT cik, cohort, date_diff('month', cohort, date)::INTEGER AS months_after, count(DISTINCT ip) AS visitors
    FROM readers
    GROUP BY ALL
)
SELECT counts.*, founding.visitors AS cohort_size, counts.visitors / founding.visitors AS retention
FROM counts JOIN counts AS founding USING (cik, cohort)
WHERE founding.months_after = 0
