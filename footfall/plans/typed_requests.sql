-- uses: log_requests
SELECT date AS log_date, requested_at, ip, cik, accession, document, status, bytes, is_index, is_crawler
FROM log_requests
WHERE date IS NOT NULL AND ip IS NOT NULL AND cik IS NOT NULL AND requested_at IS NOT NULL
