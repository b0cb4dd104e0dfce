-- uses: checked_companies
SELECT DISTINCT cik, regexp_replace(name, '[^\pL\p{Nd}]', '', 'g') AS core FROM checked_companies WHERE core <> ''
