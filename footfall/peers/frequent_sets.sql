-- uses: log_requests, robot_days
WITH items AS MATERIALIZED (
    SELECT DISTINCT ip, date, cik FROM log_requests ANTI JOIN robot_days USING (ip, date)
    WHERE ip IS NOT NULL AND date IS NOT NULL AND cik IS NOT NULL
), pairs AS (
    SELECT ip, date, a.cik AS cik_a, b.cik AS cik_b FROM items AS a JOIN items AS b USING (ip, date) WHERE a.cik < b.cik
)
SELECT cik_a, cik_b, cik_c, count(*) AS baskets, count(*) / (SELECT count(DISTINCT (ip, date)) FROM items) AS support
FROM (
    SELECT cik_a, cik_b, cik AS cik_c FROM pairs JOIN items USING (ip, date) WHERE cik_b < cik
    UNION ALL
    SELECT cik_a, cik_b, NULL FROM pairs
)
GROUP BY cik_a, cik_b, cik_c
HAVING count(*) >= 5
