-- Every 20-word window, numbered among its copies. A word goes if a later copy starts at most 19 words before it.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), positions AS (
    SELECT doc_id, len(words) AS n_words, unnest(range(len(words))) AS position, unnest(words) AS word FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM positions
), copies AS (
    SELECT *, position + 20 <= n_words AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, position) > 1 AS is_later
    FROM passages
), judged AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY position ROWS 19 PRECEDING) AS removed FROM copies
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
