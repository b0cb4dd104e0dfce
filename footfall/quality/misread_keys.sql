-- uses: log_requests, checked_companies
WITH bare AS (
    SELECT ltrim(fields.cik, '0') AS cik, log_requests.cik AS counted_cik
    FROM log_requests
    WHERE regexp_full_match(fields.cik, '\d+')
)
SELECT cik, counted_cik, count(*) AS requests, counted_cik IN (SELECT cik FROM checked_companies) AS inflates_a_company
FROM bare SEMI JOIN checked_companies USING (cik)
WHERE cik <> counted_cik
GROUP BY cik, counted_cik
