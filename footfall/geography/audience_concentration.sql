-- uses: city_totals
SELECT cik, requests, count(*) AS cities, max(total) / requests AS top_share,
    sum(total * total) / requests / requests AS concentration,
    count(*) FILTER (5 * (so_far - total) < 4 * requests) AS cities_for_80
FROM (
    SELECT *, (sum(total) OVER (PARTITION BY cik))::BIGINT AS requests,
        sum(total) OVER (PARTITION BY cik ORDER BY total DESC, geoname_id) AS so_far
    FROM city_totals
)
GROUP BY cik, requests
