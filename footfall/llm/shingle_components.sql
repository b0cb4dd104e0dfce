-- Each document's number of 5-word shingles, and the smallest id that it reaches by similarities of 0.8 or more.
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT row_no, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM places
    QUALIFY place = 0 OR place + 5 <= n_words
), sizes AS MATERIALIZED (
    SELECT row_no, doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.row_no AS one, b.row_no AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.row_no = one JOIN sizes b ON b.row_no = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reached (row_no, other) AS (
    SELECT row_no, row_no FROM sizes
    UNION
    SELECT row_no, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT own.doc_id, own.n_shingles, min(far.doc_id) AS component_id
FROM sizes own JOIN reached USING (row_no) JOIN sizes far ON far.row_no = reached.other
GROUP BY own.row_no, own.doc_id, own.n_shingles
