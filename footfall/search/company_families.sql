-- uses: name_cores, checked_companies, daily_facts
WITH RECURSIVE related(cik, other) AS (
    SELECT cik, cik FROM checked_companies
    UNION
    SELECT related.cik, b.cik FROM related JOIN name_cores AS a ON a.cik = related.other
        JOIN name_cores AS b USING (core)
)
SELECT cik, min(other) AS family_cik, count(*) AS members, coalesce(sum(total), 0)::BIGINT AS family_requests
FROM related LEFT JOIN (SELECT cik AS other, sum(count) AS total FROM daily_facts GROUP BY cik) USING (other)
GROUP BY cik
