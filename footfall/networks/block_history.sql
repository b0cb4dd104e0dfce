-- uses: checked_blocks, checked_changes
WITH states AS (
    SELECT network, NULL::DATE AS valid_from, geoname_id, coalesce(geoname_id::VARCHAR, 'no city') AS state
    FROM checked_blocks
    UNION ALL
    SELECT network, effective_date, geoname_id,
        CASE change_type WHEN 'delete' THEN 'absent' ELSE coalesce(geoname_id::VARCHAR, 'no city') END
    FROM checked_changes
    QUALIFY row_number() OVER (PARTITION BY network, effective_date ORDER BY change_id DESC) = 1
), turns AS (
    SELECT * FROM states
    QUALIFY state <> lag(state, 1, 'absent') OVER (PARTITION BY network ORDER BY valid_from NULLS FIRST)
), stretches AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY network ORDER BY valid_from NULLS FIRST) AS valid_to FROM turns
)
SELECT network, valid_from, valid_to, geoname_id FROM stretches WHERE state <> 'absent'
