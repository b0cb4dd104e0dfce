-- uses: daily_facts
WITH totals AS (
    SELECT cik, date_trunc('quarter', date)::DATE AS quarter, geoname_id, sum(count)::BIGINT AS total
    FROM daily_facts
    GROUP BY ALL
), shifted AS (
    SELECT cik, (quarter + INTERVAL 3 MONTH)::DATE AS quarter, geoname_id, total AS earlier FROM totals
), gains AS (
    SELECT *, coalesce(earlier, 0) AS previous, total - coalesce(earlier, 0) AS gain
    FROM totals LEFT JOIN shifted USING (cik, quarter, geoname_id)
)
SELECT cik, quarter, geoname_id,
    (row_number() OVER (PARTITION BY cik, quarter ORDER BY gain DESC, geoname_id))::INTEGER AS rank,
    total, previous, gain, gain / earlier AS growth
FROM gains
WHERE gain > 0 AND quarter > (SELECT min(quarter) FROM totals)
QUALIFY rank <= 5
