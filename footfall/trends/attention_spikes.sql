-- uses: daily_facts
WITH daily AS (
    SELECT cik, date, sum(count)::BIGINT AS requests,
        first(geoname_id ORDER BY count DESC, geoname_id) AS top_geoname_id
    FROM daily_facts
    GROUP BY ALL
), baselines AS (
    SELECT today.*, coalesce(earlier.requests, 0) AS past
    FROM daily AS today
    JOIN range(1, 29) AS lags(days) ON today.requests >= 10
    LEFT JOIN daily AS earlier ON earlier.cik = today.cik AND earlier.date = today.date - days::INTEGER
    WHERE today.date >= (SELECT min(date) + 28 FROM daily)
)
SELECT cik, date, requests, avg(past) AS baseline_mean,
    sqrt(28 * sum(past * past) - sum(past) * sum(past)) / 28 AS baseline_sd, top_geoname_id
FROM baselines
GROUP BY cik, date, requests, top_geoname_id
HAVING 28 * requests > sum(past)
    AND (28 * requests - sum(past)) * (28 * requests - sum(past)) > 9 * (28 * sum(past * past) - sum(past) * sum(past))
