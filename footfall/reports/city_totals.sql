-- uses: daily_facts
SELECT cik, geoname_id, sum(count)::BIGINT AS total FROM daily_facts GROUP BY ALL
