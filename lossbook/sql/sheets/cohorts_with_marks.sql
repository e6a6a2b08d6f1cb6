-- uses: sheet_files, sound_rows, export_marks, transfer_marks
WITH marked AS (
    -- A row that held nothing but a date and its old marks is gone before its sheet is checked.
    SELECT folder, file_name, row_no, ticket_id, state_date, nullif(log, '') AS log, nullif(com, '') AS com, category
    FROM transfer_marks
    JOIN review_files r USING (folder, file_name, row_no)
    JOIN sheet_files f USING (folder, file_name)
    WHERE action <> 'skipped' AND len(list_filter(range(1, len(f.names) + 1), lambda place:
        f.names[place] IS DISTINCT FROM 'state_date' AND r.cells[place] <> ''
        AND place IS DISTINCT FROM list_position(f.names, 'log')
        AND place IS DISTINCT FROM list_position(f.names, 'com'))) > 0
    QUALIFY bool_and(ticket_id IS NOT NULL AND state_date IS NOT NULL) OVER (PARTITION BY folder, file_name)
),
kept AS (
    FROM marked
    UNION ALL
    SELECT folder, file_name, row_no, ticket_id, state_date, log, com, category
    FROM sound_rows
    WHERE category = 'zero_losses' AND file_name NOT IN (SELECT file_name FROM export_marks)
        OR category IN ('main', 'closed') AND min_weekly_change_counter = 1
)
SELECT cohort, ticket_id, state_date, log, com, category, file_name, row_no
FROM (SELECT 'all' AS cohort, * FROM kept UNION ALL SELECT 'main', * FROM kept WHERE category = 'main')
QUALIFY row_number() OVER (
    PARTITION BY cohort, ticket_id
    ORDER BY regexp_matches(log, '[^ \t\r\n]') IS NOT TRUE, state_date, folder, file_name, row_no) = 1
