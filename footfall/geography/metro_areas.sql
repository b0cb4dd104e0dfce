-- uses: city_distances, city_totals
WITH RECURSIVE linked(city, other) AS (
    SELECT centre, centre FROM city_distances
    UNION
    SELECT city, geoname_id FROM linked JOIN city_distances ON centre = other AND km <= 30
), traffic AS (
    SELECT city, other, coalesce(total, 0)::BIGINT AS total
    FROM linked LEFT JOIN (SELECT geoname_id AS other, sum(total) AS total FROM city_totals GROUP BY 1) USING (other)
)
SELECT city AS geoname_id, max(total) FILTER (other = city) AS requests,
    first(other ORDER BY total DESC, other) AS metro_id, count(*) AS metro_cities, sum(total)::BIGINT AS metro_requests
FROM traffic
GROUP BY city
