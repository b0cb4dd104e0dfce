-- uses: log_requests
SELECT ip, date, count(*) AS requests, count(DISTINCT cik) AS companies, max(in_minute) AS peak_minute,
    bool_or(is_crawler IS TRUE) AS declared
FROM (
    SELECT *, count(requested_at) OVER (PARTITION BY ip, date, date_trunc('minute', requested_at)) AS in_minute
    FROM log_requests
    WHERE ip IS NOT NULL AND date IS NOT NULL
)
GROUP BY ip, date
HAVING declared OR requests > 500 OR companies > 50 OR peak_minute > 25
