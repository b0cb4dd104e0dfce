-- uses: normalised_requests
SELECT date, address, cik, count(*) AS count FROM normalised_requests GROUP BY ALL
