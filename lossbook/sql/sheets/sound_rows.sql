-- The rows of the review sheets that have no problem.
-- uses: ingest_extracts, validate_extracts
SELECT *, lower(folder) AS category, coalesce(trim(log, E' \t\r\n'), '') = '' AS unmarked
FROM ingest_extracts
ANTI JOIN validate_extracts USING (folder, file_name)
