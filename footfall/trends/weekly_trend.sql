-- uses: daily_facts
WITH active AS (
    SELECT cik, date_trunc('week', date)::DATE AS week, sum(count) AS total FROM daily_facts GROUP BY ALL
), weeks AS (
    SELECT cik, week, coalesce(total, 0)::BIGINT AS requests
    FROM (
        SELECT cik, unnest(generate_series(min(week), max(week), INTERVAL 7 DAY))::DATE AS week
        FROM active GROUP BY cik
    )
    LEFT JOIN active USING (cik, week)
)
SELECT *, requests - lag(requests) OVER by_week AS change,
    avg(requests) OVER (by_week ROWS 3 PRECEDING) AS average_4, (sum(requests) OVER by_week)::BIGINT AS running_total
FROM weeks
WINDOW by_week AS (PARTITION BY cik ORDER BY week)
