-- uses: parsed_requests
SELECT * FROM parsed_requests WHERE issued_at IS NULL
