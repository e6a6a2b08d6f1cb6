-- uses: sheet_files, ingest_extracts
WITH linked AS (
    SELECT
        folder,
        file_name,
        try_cast(regexp_extract(ticket_link, '/tickets/([0-9]{1,18})/?$', 1) AS BIGINT) AS linked_id,
        row_no,
        coalesce(trim(log, E' \t\r\n'), '') AS log,
        coalesce(trim(com, E' \t\r\n'), '') AS com
    FROM ingest_extracts
    JOIN sheet_files USING (folder, file_name)
    WHERE category = 'marks' AND list_has_all(names, ['ticket_link', 'log', 'com'])
    QUALIFY bool_and(linked_id IS NOT NULL) OVER (PARTITION BY folder, file_name)
)
SELECT file_name, linked_id AS ticket_id, row_no, log, com
FROM linked
QUALIFY row_number() OVER (PARTITION BY file_name, linked_id ORDER BY log = '', folder, row_no) = 1
