-- Each document's words, and those of them that lie in a window of 13 words of a benchmark item.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id, text, false AS is_item FROM documents
          UNION ALL BY NAME SELECT item_id, text, true AS is_item FROM benchmark)
), places AS (
    SELECT row_no, is_item, item_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no, width ORDER BY place ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING) AS passage
    FROM places, (SELECT DISTINCT least(n_words, 13) AS width FROM places WHERE is_item)
    QUALIFY place + width <= n_words
), hits AS (
    SELECT doc.row_no, item.item_id::VARCHAR AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS place
    FROM passages doc JOIN passages item USING (passage)
    WHERE NOT doc.is_item AND item.is_item AND item.width = least(item.n_words, 13)
)
SELECT doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
