-- Every review sheet but lock files, with its header as stored and its column names. Both are empty without row 0.
SELECT
    folder,
    file_name,
    lower(folder) AS category,
    list_transform(coalesce(any_value(cells) FILTER (row_no = 0), []), lambda c: coalesce(c, '')) AS header,
    list_transform(
        list_transform(header, lambda c: trim(c, E' \t\r\n')),
        lambda c: CASE c WHEN 'comm' THEN 'com' WHEN 'resolve_date' THEN 'state_date' ELSE c END) AS names
FROM review_files
WHERE NOT starts_with(file_name, '~$')
GROUP BY folder, file_name
