-- uses: name_words, single_byte_alphabet
WITH keywords AS MATERIALIZED (
    SELECT DISTINCT upper(replace(keyword, 'ß', 'SS')) AS typed, translate(typed, wide, narrow) AS spelling
    FROM report_requests, single_byte_alphabet
    WHERE search_method = 'name' AND company_selector IS NULL AND keyword <> ''
), words AS MATERIALIZED (
    SELECT cik, translate(word, wide, narrow) AS spelling FROM name_words, single_byte_alphabet
), distances AS (
    SELECT typed AS keyword, cik, min(levenshtein(keywords.spelling, words.spelling))::INTEGER AS distance
    FROM keywords JOIN words ON abs(length(keywords.spelling) - length(words.spelling)) <= 2
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY keyword ORDER BY distance, cik))::INTEGER AS rank
FROM distances
WHERE distance <= 2
QUALIFY rank <= 5
