-- Every window of every item, compared with every window of the same length in every document.
WITH doc_words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), item_words AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 10) AS width
    FROM benchmark
    WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM item_words
), doc_windows AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM doc_words, (SELECT DISTINCT width FROM item_words)
), hits AS (
    SELECT doc_id, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + width)) AS position FROM doc_windows JOIN item_windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM doc_words LEFT JOIN hits USING (doc_id)
