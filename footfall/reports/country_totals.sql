-- uses: daily_facts
SELECT cik, country_iso_code, sum(count)::BIGINT AS total
FROM daily_facts
WHERE date BETWEEN '2016-01-01' AND '2016-01-31'
GROUP BY ALL
