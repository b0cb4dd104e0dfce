-- uses: log_requests, counted_requests
WITH erased AS (
    SELECT ip
    FROM (SELECT ip FROM log_requests WHERE ip IS NOT NULL GROUP BY ip HAVING count(DISTINCT date) <= 60)
    LEFT JOIN (SELECT ip, count(*) AS counted FROM counted_requests GROUP BY ip) USING (ip)
    ORDER BY counted DESC NULLS LAST, ip
    LIMIT 1
),
remaining AS (
    SELECT date, cik, date IS NOT NULL AND ip IS NOT NULL AND cik IS NOT NULL AND requested_at IS NOT NULL AS usable
    FROM log_requests ANTI JOIN erased USING (ip)
)
SELECT 'facts' AS store, date, cik, geoname_id, count(*) AS count
FROM counted_requests ANTI JOIN erased USING (ip) GROUP BY date, cik, geoname_id
UNION ALL
SELECT 'typed', date, cik, NULL, count(*) FROM remaining WHERE usable GROUP BY date, cik
UNION ALL
SELECT 'quarantine', date, NULL, NULL, count(*) FROM remaining WHERE NOT usable GROUP BY date
