-- uses: daily_facts, checked_cities
WITH ranked AS (
    SELECT cik, geoname_id,
        (row_number() OVER (PARTITION BY cik ORDER BY sum(count) DESC, geoname_id))::INTEGER AS rank,
        sum(count)::BIGINT AS total
    FROM daily_facts
    WHERE year(date) = 2016
    GROUP BY cik, geoname_id
)
SELECT ranked.*, country_name, region_name AS region, city_name AS city, lat, lng
FROM ranked JOIN checked_cities USING (geoname_id)
WHERE rank <= 20
