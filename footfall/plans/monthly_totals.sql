-- uses: restated_facts
SELECT date_trunc('month', date)::DATE AS month, cik, country_iso_code,
    sum(count)::BIGINT AS total, count(DISTINCT date)::INTEGER AS active_days
FROM restated_facts
GROUP BY ALL
