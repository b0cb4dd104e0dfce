-- uses: hits_by_city, daily_facts, checked_cities, checked_companies
SELECT gap, id, sum(count)::BIGINT AS requests, min(date) AS first_date, max(date) AS last_date
FROM (
    SELECT 'location' AS gap, geoname_id::VARCHAR AS id, count, date
    FROM hits_by_city ANTI JOIN geo_locations USING (geoname_id)
    UNION ALL
    SELECT 'coordinates', geoname_id::VARCHAR, count, date FROM daily_facts ANTI JOIN checked_cities USING (geoname_id)
    UNION ALL
    SELECT 'company_name', cik, count, date FROM daily_facts
    WHERE cik NOT IN (SELECT cik FROM checked_companies WHERE name IS NOT NULL)
)
GROUP BY ALL
