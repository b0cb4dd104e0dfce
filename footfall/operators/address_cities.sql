-- uses: holding_blocks
SELECT address, network, geoname_id
FROM holding_blocks JOIN ip_networks USING (network)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY prefix_len DESC) = 1
