-- uses: sheet_files
SELECT
    folder,
    file_name,
    coalesce(array_to_string(list_filter(expected, lambda n: NOT list_contains(header, n)), ','), '') AS missing,
    coalesce(array_to_string(list_filter(header, lambda n: NOT list_contains(expected, n)), ','), '') AS extra,
    CASE
        WHEN header = expected THEN 'ok'
        WHEN list_sort(list_distinct(header)) = list_sort(expected) THEN 'reordered'
        ELSE 'different'
    END AS verdict
FROM (SELECT *, ['ticket_id', 'state_date', 'ticket_link', 'log', 'com'] AS expected FROM sheet_files)
WHERE category = 'daily'
