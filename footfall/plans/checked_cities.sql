SELECT * FROM (
    SELECT DISTINCT * FROM city_coordinates
    WHERE geoname_id IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180
)
QUALIFY count(*) OVER (PARTITION BY geoname_id) = 1
