-- uses: checked_blocks, checked_changes
WITH deciding AS (
    SELECT * FROM checked_changes
    QUALIFY row_number() OVER (PARTITION BY network ORDER BY effective_date DESC, change_id DESC) = 1
)
SELECT network, geoname_id, change_id FROM deciding WHERE change_type = 'upsert'
UNION ALL
SELECT network, geoname_id, NULL FROM checked_blocks ANTI JOIN deciding USING (network)
