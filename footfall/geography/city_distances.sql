-- Every two cities at most 100 km apart, by the haversine formula.
-- uses: checked_cities
SELECT a.geoname_id AS centre, b.geoname_id,
    2 * 6371 * asin(least(1, sqrt(
        sin(radians(a.lat - b.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(a.lng - b.lng) / 2) ** 2
    ))) AS km
FROM checked_cities AS a JOIN checked_cities AS b ON b.lat BETWEEN a.lat - 1 AND a.lat + 1
WHERE km <= 100
