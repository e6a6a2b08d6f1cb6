-- uses: ingest_extracts, export_marks
SELECT
    folder, file_name, r.row_no, ticket_id, state_date,
    if(has_marks, coalesce(m.log, ''), r.log) AS log,
    if(has_marks, coalesce(m.com, ''), r.com) AS com,
    CASE WHEN NOT has_marks THEN 'skipped' WHEN m.log IS NULL THEN 'cleared' ELSE 'matched' END AS action
FROM (SELECT *, file_name IN (SELECT file_name FROM export_marks) AS has_marks FROM ingest_extracts) r
LEFT JOIN export_marks m USING (file_name, ticket_id)
WHERE lower(folder) = 'zero_losses'
