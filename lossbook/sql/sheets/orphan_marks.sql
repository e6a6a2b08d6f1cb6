-- uses: ingest_extracts, export_marks
SELECT
    file_name,
    count(*) AS marks,
    count(*) FILTER (log <> '') AS filled_marks,
    count(*) FILTER (orphan) AS orphans,
    coalesce(array_to_string((list(ticket_id ORDER BY row_no, ticket_id) FILTER (orphan))[:10], ','), '') AS sample_ids
FROM (
    SELECT *, log <> '' AND NOT EXISTS (
        FROM ingest_extracts r
        WHERE lower(r.folder) = 'zero_losses' AND r.file_name = m.file_name AND r.ticket_id = m.ticket_id) AS orphan
    FROM export_marks m)
GROUP BY file_name
