-- Every run of one to three lines that are not blank, numbered among its copies. Later copies go, with the blank
-- lines inside, if the run has three lines, six words or ten copies.
WITH lines AS (
    SELECT doc_id, unnest(range(len(parts))) AS number, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), ahead AS (
    SELECT doc_id, [number, lead(number) OVER down, lead(number, 2) OVER down] AS numbers,
        [content, lead(content) OVER down, lead(content, 2) OVER down] AS contents
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines)
    WHERE content <> ''
    WINDOW down AS (PARTITION BY doc_id ORDER BY number)
), runs AS (
    SELECT doc_id, numbers[1] AS first, numbers[width] AS last, contents[1:width] AS run
    FROM ahead, range(1, 4) AS widths(width)
    WHERE numbers[width] IS NOT NULL
), counted AS (
    SELECT *, len(regexp_extract_all(array_to_string(run, ' '), '[^\x20\x09-\x0D]+')) AS words,
        count(*) OVER (PARTITION BY run) AS copies, row_number() OVER (PARTITION BY run ORDER BY doc_id, first) AS nth
    FROM runs
), deleted AS (
    SELECT DISTINCT doc_id, unnest(range(first, last + 1)) AS number, true AS is_deleted
    FROM counted
    WHERE nth > 1 AND (len(run) = 3 OR words >= 6 OR copies >= 10)
), rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(is_deleted) AS n_removed_lines,
        coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_deleted IS NULL), '') AS text
    FROM lines LEFT JOIN deleted USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed_lines, 0) AS n_removed_lines,
    coalesce(rebuilt.text, documents.text) AS text
FROM documents LEFT JOIN rebuilt USING (doc_id)
