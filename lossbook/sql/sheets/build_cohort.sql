-- uses: sound_rows
SELECT ticket_id, state_date, log, com, db_type, file_name, row_no
FROM sound_rows
WHERE category = 'daily' AND dop_check IS DISTINCT FROM 'true'
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY unmarked, state_date, folder, file_name, row_no) = 1
