-- uses: daily_facts
WITH weekly AS (
    SELECT cik, geoname_id, date_trunc('week', date)::DATE AS week, sum(count) AS total FROM daily_facts GROUP BY ALL
), starts AS (
    SELECT cik, geoname_id, week FROM weekly
    QUALIFY lag(week) OVER (PARTITION BY cik, geoname_id ORDER BY week) IS DISTINCT FROM week - 7
)
SELECT weekly.cik, weekly.geoname_id, starts.week AS first_week, max(weekly.week) AS last_week,
    count(*)::INTEGER AS weeks, sum(total)::BIGINT AS requests
FROM weekly ASOF JOIN starts
    ON weekly.cik = starts.cik AND weekly.geoname_id = starts.geoname_id AND weekly.week >= starts.week
GROUP BY ALL
HAVING count(*) >= 4
