-- uses: counted_requests
WITH zoned AS MATERIALIZED (
    SELECT * FROM counted_requests
    WHERE requested_at IS NOT NULL AND time_zone IN (SELECT name FROM pg_timezone_names())
), hours AS (
    SELECT country_iso_code, isodow(moment)::INTEGER AS weekday, hour(moment)::INTEGER AS hour, count(*) AS requests
    FROM (SELECT country_iso_code, timezone(time_zone, timezone('UTC', requested_at)) AS moment FROM zoned)
    GROUP BY ALL
)
SELECT *, requests / sum(requests) OVER (PARTITION BY country_iso_code) AS share FROM hours
