-- uses: city_distances, city_totals
WITH RECURSIVE options AS MATERIALIZED (
    SELECT stop.cik, centre, near.geoname_id, served.total
    FROM city_totals AS stop
    JOIN city_distances AS near ON centre = stop.geoname_id
    JOIN city_totals AS served ON served.cik = stop.cik AND served.geoname_id = near.geoname_id
), tour(cik, stop_no, geoname_id, gained, reached) AS (
    SELECT DISTINCT cik, 0, NULL::BIGINT, 0::BIGINT, []::BIGINT[] FROM options
    UNION ALL
    SELECT cik, stop_no + 1, centre, sum(total)::BIGINT, any_value(reached) || list(options.geoname_id)
    FROM tour JOIN options USING (cik)
    WHERE stop_no < 5 AND NOT list_contains(reached, options.geoname_id)
    GROUP BY cik, stop_no, centre
    QUALIFY row_number() OVER (PARTITION BY cik ORDER BY sum(total) DESC, centre) = 1
)
SELECT cik, stop_no, geoname_id, gained,
    sum(gained) OVER (PARTITION BY cik ORDER BY stop_no) / requests AS reached_share
FROM tour JOIN (SELECT cik, sum(total) AS requests FROM options WHERE centre = geoname_id GROUP BY cik) USING (cik)
WHERE stop_no > 0
