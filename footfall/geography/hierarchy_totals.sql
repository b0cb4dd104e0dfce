-- uses: city_totals
SELECT cik, ['world', 'continent', 'country', 'region', 'city'][depth + 1] AS level,
    CASE WHEN depth >= 1 THEN continent_code END AS continent_code,
    CASE WHEN depth >= 2 THEN country_iso_code END AS country_iso_code,
    CASE WHEN depth >= 3 THEN subdivision_name END AS subdivision_name,
    CASE WHEN depth >= 4 THEN geoname_id END AS geoname_id,
    sum(total)::BIGINT AS total
FROM city_totals JOIN geo_locations USING (geoname_id), range(5) AS depths(depth)
GROUP BY ALL
