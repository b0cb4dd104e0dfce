-- uses: log_requests
WITH counts AS (
    SELECT month, field, value, count(*) AS n
    FROM (
        SELECT date_trunc('month', date)::DATE AS month, fields.*
        FROM log_requests WHERE log_requests.date IS NOT NULL
    )
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE month)))
    GROUP BY ALL
)
SELECT month, field, sum(n)::BIGINT AS log_rows, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
    count(value) AS distinct_values, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_rows
FROM counts
GROUP BY ALL
