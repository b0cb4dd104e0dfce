-- The number of every valid address that a caller has, with or without its mask replaced.
-- uses: parsed_requests
WITH parts AS (
    SELECT address, [try_cast(part AS BIGINT) FOR part IN string_split(address, '.')] AS n
    FROM (SELECT address FROM parsed_requests UNION SELECT ip FROM parsed_requests)
    WHERE regexp_full_match(address, '((0|[1-9]\d{0,2})\.){3}(0|[1-9]\d{0,2})')
)
SELECT address, n[1] * 16777216 + n[2] * 65536 + n[3] * 256 + n[4] AS number FROM parts WHERE list_max(n) <= 255
