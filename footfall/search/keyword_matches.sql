-- uses: titled_names
SELECT cik, regexp_replace(titled, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS name
FROM titled_names
WHERE titled_names.name LIKE '%CAPITAL%'
