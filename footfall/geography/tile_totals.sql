-- uses: city_totals, checked_cities
SELECT cik, zoom,
    least(floor(2 ** zoom * (lng + 180) / 360), 2 ** zoom - 1)::INTEGER AS tile_x,
    CASE WHEN lat > 85.0511 THEN 0 WHEN lat < -85.0511 THEN 2 ** zoom - 1
        ELSE floor(2 ** zoom * (1 - asinh(tan(radians(lat))) / pi()) / 2) END::INTEGER AS tile_y,
    sum(total)::BIGINT AS total, count(DISTINCT geoname_id) AS cities
FROM city_totals JOIN checked_cities USING (geoname_id), (VALUES (2), (5), (8)) AS zooms(zoom)
GROUP BY ALL
