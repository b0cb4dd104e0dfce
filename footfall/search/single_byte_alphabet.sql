-- DuckDB counts edits in bytes. This maps each accented character in use to an ASCII one that
-- upper-case text doesn't hold, so that every character is one byte.
WITH accented AS (
    SELECT DISTINCT unnest(regexp_extract_all(upper(text), '[^\x00-\x7f]')) AS letter
    FROM (SELECT name AS text FROM cik_company UNION ALL SELECT keyword FROM report_requests)
)
SELECT coalesce(string_agg(letter, '' ORDER BY letter), '') AS wide,
    'abcdefghijklmnopqrstuvwxyz' || array_to_string([chr(code::INTEGER) FOR code IN range(14, 32)], '') AS narrow
FROM accented
