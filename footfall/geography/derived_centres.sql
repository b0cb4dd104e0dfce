-- uses: block_bounds, checked_cities
SELECT geoname_id, blocks, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lng
FROM (
    SELECT geoname_id, count(*) AS blocks, sum(cos(radians(latitude)) * cos(radians(longitude))) AS x,
        sum(cos(radians(latitude)) * sin(radians(longitude))) AS y, sum(sin(radians(latitude))) AS z
    FROM ip_networks SEMI JOIN block_bounds USING (network) ANTI JOIN checked_cities USING (geoname_id)
    WHERE geoname_id IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY geoname_id
)
