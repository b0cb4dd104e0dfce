-- The numeric ends of every valid block that the database or its feed mentions.
WITH parts AS (
    SELECT network, [try_cast(part AS BIGINT) FOR part IN regexp_split_to_array(network, '[./]')] AS n
    FROM (SELECT network FROM ip_networks UNION SELECT network FROM network_changes)
    WHERE regexp_full_match(network, '((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})/(0|[1-9]\d?)')
), numbers AS (
    SELECT network, n[5]::INTEGER AS prefix_len, n[1] * 16777216 + n[2] * 65536 + n[3] * 256 + n[4] AS first_address,
        (2 ** (32 - n[5]))::BIGINT AS size
    FROM parts
    WHERE list_max(n) <= 255 AND n[5] <= 32
)
SELECT network, prefix_len, first_address, first_address + size - 1 AS last_address
FROM numbers
WHERE first_address % nullif(size, 0) = 0
