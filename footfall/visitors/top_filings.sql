-- uses: log_requests
SELECT cik, accession,
    (row_number() OVER (PARTITION BY cik ORDER BY visitors DESC, downloads DESC, accession))::INTEGER AS rank,
    visitors, downloads, bytes
FROM (
    SELECT cik, accession, count(DISTINCT ip) AS visitors, count(*) AS downloads,
        coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM log_requests
    WHERE ip IS NOT NULL AND cik IS NOT NULL AND accession IS NOT NULL AND status = 200 AND is_index IS NOT TRUE
    GROUP BY ALL
)
QUALIFY rank <= 5
