-- uses: daily_facts, top_cities_per_company, company_names
WITH countries AS (
    SELECT cik, list({country: code, value: total, name: code} ORDER BY code NULLS LAST) AS country_data
    FROM (
        SELECT cik, country_iso_code AS code, sum(count)::BIGINT AS total
        FROM daily_facts WHERE year(date) = 2016 GROUP BY ALL
    )
    GROUP BY cik
), cities AS (
    SELECT cik,
        list({value: total, country: country_name, region: region, name: city, lat: lat, lon: lng}
            ORDER BY rank) AS points
    FROM top_cities_per_company
    GROUP BY cik
)
SELECT cik, company_name AS name, 'From 2016-01-01 to 2016-12-31' AS period, country_data,
    coalesce(points, []) AS city_data
FROM countries LEFT JOIN cities USING (cik) LEFT JOIN company_names USING (cik)
