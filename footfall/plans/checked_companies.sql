SELECT DISTINCT ltrim(cik, '0') AS cik, upper(replace(name, 'ß', 'SS')) AS name
FROM cik_company
WHERE regexp_full_match(cik, '0*[1-9]\d*')
