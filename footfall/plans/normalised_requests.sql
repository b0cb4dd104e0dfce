-- uses: log_requests
SELECT date, address, cik FROM log_requests WHERE date IS NOT NULL AND address IS NOT NULL AND cik IS NOT NULL
