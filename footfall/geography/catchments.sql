-- uses: city_distances, city_totals
SELECT centre AS geoname_id, count(DISTINCT near.geoname_id) AS cities,
    coalesce(sum(total) FILTER (near.geoname_id = centre), 0)::BIGINT AS own_requests,
    coalesce(sum(total), 0)::BIGINT AS requests, count(DISTINCT cik) AS companies
FROM city_distances AS near LEFT JOIN city_totals USING (geoname_id)
GROUP BY centre
