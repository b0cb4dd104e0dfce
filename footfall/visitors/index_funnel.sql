-- uses: log_requests
WITH readings AS (
    SELECT DISTINCT ip, cik, accession, epoch(requested_at) AS second, is_index
    FROM log_requests
    WHERE ip IS NOT NULL AND cik IS NOT NULL AND accession IS NOT NULL AND requested_at IS NOT NULL
), waits AS (
    SELECT cik, (
        SELECT min(later.second - viewed.second) FROM readings AS later
        WHERE later.ip = viewed.ip AND later.cik = viewed.cik AND later.accession = viewed.accession
            AND NOT later.is_index AND later.second - viewed.second BETWEEN 0 AND 1800
    ) AS wait
    FROM readings AS viewed
    WHERE is_index
)
SELECT cik, count(*) AS index_views, count(wait) AS followed_views, count(wait) / count(*) AS follow_rate,
    avg(wait) AS mean_seconds
FROM waits
GROUP BY cik
