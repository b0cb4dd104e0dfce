-- uses: counted_requests, robot_days
SELECT cik, address,
    (row_number() OVER (PARTITION BY cik ORDER BY days DESC, filings DESC, last_date DESC, address))::INTEGER AS rank,
    days, filings, last_date, geoname_id, country_iso_code, count(*) OVER (PARTITION BY address) AS companies_followed
FROM (
    SELECT cik, address, geoname_id, country_iso_code, count(DISTINCT date) AS days,
        count(DISTINCT accession) AS filings, max(date) AS last_date
    FROM counted_requests ANTI JOIN robot_days USING (ip, date)
    WHERE accession IS NOT NULL AND status = 200 AND is_index IS NOT TRUE
    GROUP BY ALL
    HAVING days >= 2 AND filings >= 2
)
QUALIFY rank <= 20
