-- uses: name_cores, single_byte_alphabet
WITH spelled AS MATERIALIZED (SELECT cik, translate(core, wide, narrow) AS core FROM name_cores, single_byte_alphabet)
SELECT a.cik AS cik_a, b.cik AS cik_b, min(levenshtein(a.core, b.core))::INTEGER AS distance
FROM spelled AS a JOIN spelled AS b ON a.cik < b.cik AND abs(length(a.core) - length(b.core)) <= 1
WHERE levenshtein(a.core, b.core) <= 1
GROUP BY ALL
