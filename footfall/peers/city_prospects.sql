-- uses: top_peers, city_totals
WITH leading_cities AS (
    SELECT cik AS peer_cik, geoname_id, total FROM city_totals
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY total DESC, geoname_id) <= 20
), prospects AS (
    SELECT cik, geoname_id, count(*) AS peers, sum(total)::BIGINT AS peer_requests
    FROM top_peers JOIN leading_cities USING (peer_cik)
    GROUP BY ALL
)
SELECT cik, geoname_id,
    (row_number() OVER (PARTITION BY cik ORDER BY peers DESC, peer_requests DESC, geoname_id))::INTEGER AS rank,
    peers, peer_requests
FROM prospects ANTI JOIN city_totals USING (cik, geoname_id)
QUALIFY rank <= 10
