-- uses: checked_companies
SELECT DISTINCT cik, word
FROM (SELECT cik, unnest(regexp_split_to_array(name, '[[:space:]]')) AS word FROM checked_companies)
WHERE word <> ''
