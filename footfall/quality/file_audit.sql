-- uses: log_requests
SELECT date AS log_date, count(*) AS log_rows, count(*) FILTER (requested_at IS NULL) AS untimed_rows,
    count(*) FILTER (requested_at::DATE < date) AS late_rows,
    count(*) FILTER (requested_at::DATE > date) AS future_rows,
    count(*) FILTER (delivery > 1) AS repeated_rows
FROM (
    SELECT *, row_number() OVER (PARTITION BY fields ORDER BY date) AS delivery
    FROM log_requests WHERE date IS NOT NULL
)
GROUP BY ALL
