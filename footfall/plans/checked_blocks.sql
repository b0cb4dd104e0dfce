-- uses: block_bounds
SELECT network, prefix_len, first_address, last_address, geoname_id FROM ip_networks JOIN block_bounds USING (network)
