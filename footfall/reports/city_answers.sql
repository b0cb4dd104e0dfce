-- uses: resolved_submissions, daily_facts, checked_cities
WITH ranked AS (
    SELECT request_id, geoname_id,
        (row_number() OVER (PARTITION BY request_id ORDER BY sum(count) DESC, geoname_id))::INTEGER AS rank,
        sum(count)::BIGINT AS total
    FROM resolved_submissions JOIN daily_facts USING (cik)
    WHERE status = 'ok' AND date BETWEEN start_date AND end_date
    GROUP BY request_id, geoname_id
)
SELECT ranked.*, city_name AS city, lat, lng AS lon FROM ranked JOIN checked_cities USING (geoname_id) WHERE rank <= 20
