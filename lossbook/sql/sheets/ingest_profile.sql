-- uses: ingest_extracts
SELECT
    CASE WHEN category IS NOT NULL THEN 'category' WHEN perimeter IS NOT NULL THEN 'perimeter' ELSE 'total' END
        AS grain,
    coalesce(category, perimeter, 'all') AS label,
    count(*) AS row_count,
    count(DISTINCT ticket_id) AS tickets,
    row_count - tickets AS surplus,
    count(DISTINCT ticket_id) FILTER (trim(log, E' \t\r\n') <> '') AS marked_tickets,
    min(state_date) AS first_date,
    max(state_date) AS last_date
FROM (SELECT *, lower(folder) AS category, coalesce(db_type, 'unknown') AS perimeter FROM ingest_extracts)
WHERE ticket_id IS NOT NULL
GROUP BY GROUPING SETS ((category), (perimeter), ())
HAVING row_count > 0
