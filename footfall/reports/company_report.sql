-- uses: daily_facts, checked_cities, company_names
WITH own AS (
    SELECT * FROM daily_facts WHERE cik = '7204418' AND date BETWEEN '2016-10-01' AND '2016-10-31'
), top AS (
    SELECT geoname_id, sum(count)::BIGINT AS value FROM own GROUP BY ALL ORDER BY value DESC, geoname_id LIMIT 20
), points AS (
    SELECT 'city' AS kind, geoname_id, country_name AS country, region_name AS region, city_name AS name,
        value, lat, lng AS lon
    FROM top JOIN checked_cities USING (geoname_id)
    UNION ALL
    SELECT 'country', NULL, country_iso_code, NULL, country_iso_code, sum(count)::BIGINT, NULL, NULL
    FROM own GROUP BY country_iso_code
)
SELECT '7204418' AS cik, (SELECT company_name FROM company_names WHERE company_names.cik = '7204418') AS company_name,
    'From 2016-10-01 to 2016-10-31' AS period, *
FROM points
