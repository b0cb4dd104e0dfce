-- uses: daily_facts, checked_companies, company_names
SELECT cik, company_name AS name,
    (SELECT count(checked_companies.name) FROM checked_companies WHERE checked_companies.cik = known.cik) AS names,
    coalesce(sum(count), 0)::BIGINT AS requests, count(DISTINCT geoname_id) AS cities,
    count(DISTINCT country_iso_code) AS countries, min(date) AS first_date, max(date) AS last_date
FROM (SELECT cik FROM daily_facts UNION SELECT cik FROM checked_companies) AS known
LEFT JOIN company_names USING (cik) LEFT JOIN daily_facts USING (cik)
GROUP BY known.cik, company_name
