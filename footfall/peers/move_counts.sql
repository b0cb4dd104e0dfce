-- uses: log_requests
SELECT cik, peer_cik, count(*) AS moves
FROM (
    SELECT cik, lead(cik) OVER in_order AS peer_cik,
        epoch(lead(requested_at) OVER in_order) - epoch(requested_at) AS pause
    FROM log_requests
    WHERE ip IS NOT NULL AND cik IS NOT NULL AND requested_at IS NOT NULL AND is_crawler IS NOT TRUE
    WINDOW in_order AS (PARTITION BY ip ORDER BY requested_at, cik)
)
WHERE cik <> peer_cik AND pause <= 1800
GROUP BY ALL
