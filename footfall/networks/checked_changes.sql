-- uses: block_bounds
SELECT DISTINCT * FROM network_changes
WHERE change_type IN ('upsert', 'delete') AND network IN (SELECT network FROM block_bounds)
