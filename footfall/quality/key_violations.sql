-- uses: daily_facts, issue_facts
SELECT geoname_id, cik, date, count(*) AS copies, sum(count)::BIGINT AS total
FROM (FROM daily_facts UNION ALL BY NAME FROM issue_facts)
GROUP BY geoname_id, cik, date
HAVING count(*) > 1 OR geoname_id IS NULL OR cik IS NULL OR date IS NULL
