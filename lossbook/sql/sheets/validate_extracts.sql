-- uses: sheet_files, ingest_extracts
WITH files AS (
    SELECT
        *,
        ['ticket_id', 'state_date'] || CASE
            WHEN category = 'daily' THEN ['ticket_link']
            WHEN category IN ('main', 'closed') THEN ['min_weekly_change_counter']
            ELSE [] END AS required,
        (SELECT count(*) FROM ingest_extracts r WHERE r.folder = f.folder AND r.file_name = f.file_name) AS file_rows
    FROM sheet_files f
    WHERE category <> 'marks'
),
faulty_rows AS (
    SELECT folder, file_name, column_name, 'empty' AS problem, file_rows
    FROM (SELECT *, unnest(list_intersect(required, names)) AS column_name FROM files)
    JOIN ingest_extracts USING (folder, file_name)
    WHERE CASE column_name
        WHEN 'ticket_id' THEN ticket_id IS NULL
        WHEN 'state_date' THEN state_date IS NULL
        WHEN 'ticket_link' THEN ticket_link IS NULL
        ELSE min_weekly_change_counter IS NULL END
    UNION ALL
    SELECT folder, file_name, 'ticket_link', 'unknown_prefix', file_rows
    FROM files JOIN ingest_extracts USING (folder, file_name)
    WHERE category = 'daily' AND ticket_link IS NOT NULL AND db_type IS NULL
    UNION ALL
    SELECT folder, file_name, 'dop_check', 'not_true', file_rows
    FROM files JOIN ingest_extracts USING (folder, file_name)
    WHERE category = 'daily' AND dop_check <> 'true'
)
SELECT folder, file_name, column_name, problem, count(*) AS bad_rows, file_rows FROM faulty_rows GROUP BY ALL
UNION ALL
SELECT folder, file_name, column_name, 'missing', NULL, file_rows
FROM (SELECT *, unnest(required || ['log', 'com']) AS column_name FROM files)
WHERE NOT list_contains(names, column_name)
UNION ALL
SELECT folder, file_name, 'folder', 'unknown_category', NULL, file_rows
FROM files
WHERE category NOT IN ('daily', 'main', 'closed', 'zero_losses')
