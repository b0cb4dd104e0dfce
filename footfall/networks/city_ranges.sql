-- uses: checked_blocks
WITH edges AS (
    SELECT first_address AS edge FROM checked_blocks UNION SELECT last_address + 1 FROM checked_blocks
), owners AS (
    SELECT edge, arg_max_null(geoname_id, prefix_len) AS geoname_id
    FROM edges JOIN checked_blocks ON edge BETWEEN first_address AND last_address
    GROUP BY edge
), turns AS (
    SELECT edge, geoname_id FROM edges LEFT JOIN owners USING (edge)
    QUALIFY geoname_id IS DISTINCT FROM lag(geoname_id) OVER (ORDER BY edge)
), runs AS (
    SELECT edge AS first_address, lead(edge) OVER (ORDER BY edge) - 1 AS last_address, geoname_id FROM turns
)
SELECT * FROM runs WHERE geoname_id IS NOT NULL
