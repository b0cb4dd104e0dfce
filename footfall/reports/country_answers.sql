-- uses: resolved_submissions, daily_facts
SELECT request_id, cik, country_iso_code, sum(count)::BIGINT AS total
FROM resolved_submissions JOIN daily_facts USING (cik)
WHERE status = 'ok' AND date BETWEEN start_date AND end_date
GROUP BY ALL
