-- uses: daily_facts, keyword_matches
SELECT country_iso_code, sum(own)::BIGINT AS total, count(*) AS companies, first(cik ORDER BY own DESC, cik) AS top_cik
FROM (
    SELECT country_iso_code, cik, sum(count) AS own
    FROM daily_facts SEMI JOIN keyword_matches USING (cik)
    WHERE year(date) = 2016
    GROUP BY ALL
)
GROUP BY ALL
