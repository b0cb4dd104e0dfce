-- uses: daily_facts
SELECT cik, geoname_id, sum(count)::BIGINT AS total
FROM daily_facts
WHERE cik = '7204418' AND date BETWEEN '2016-08-01' AND '2016-08-31'
GROUP BY ALL
