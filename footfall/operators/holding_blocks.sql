-- uses: address_numbers, block_bounds
SELECT address, network, prefix_len
FROM address_numbers JOIN block_bounds ON number BETWEEN first_address AND last_address
