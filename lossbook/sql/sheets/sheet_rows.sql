-- The data rows that hold more than a date, with their cells by name, still as text.
-- uses: sheet_files
WITH named_cells AS (
    SELECT folder, file_name, category, row_no, place, names[place] AS name, nullif(cells[place], '') AS cell
    FROM review_files
    JOIN (SELECT *, generate_subscripts(names, 1) AS place FROM sheet_files) USING (folder, file_name)
    WHERE row_no > 0
)
SELECT
    folder, file_name, category, row_no,
    trim(first(cell ORDER BY place) FILTER (name = 'ticket_id'), E' \t\r\n') AS id_text,
    trim(first(cell ORDER BY place) FILTER (name = 'state_date'), E' \t\r\n') AS date_text,
    trim(first(cell ORDER BY place) FILTER (name = 'ticket_link'), E' \t\r\n') AS link_text,
    trim(first(cell ORDER BY place) FILTER (name = 'dop_check'), E' \t\r\n') AS recheck_text,
    trim(first(cell ORDER BY place) FILTER (name = 'min_weekly_change_counter'), E' \t\r\n') AS counter_text,
    trim(first(cell ORDER BY place) FILTER (name = 'losses_sum_usd'), E' \t\r\n') AS losses_text,
    first(cell ORDER BY place) FILTER (name = 'log') AS log,
    first(cell ORDER BY place) FILTER (name = 'com') AS com
FROM named_cells
GROUP BY folder, file_name, category, row_no
HAVING count(cell) FILTER (name <> 'state_date') > 0
