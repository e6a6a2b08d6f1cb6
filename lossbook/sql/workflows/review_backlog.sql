-- uses: review_queue, build_cohort, ingest_extracts, validate_extracts
WITH in_rejected_sheets AS (
    SELECT ticket_id
    FROM ingest_extracts
    SEMI JOIN validate_extracts USING (folder, file_name)
    WHERE lower(folder) = 'daily' AND dop_check IS DISTINCT FROM 'true'
),
both_lists AS (
    SELECT
        ticket_id, coalesce(q.db_type, c.db_type) AS db_type, queue_position, tier, losses, check_code, log, com,
        c.file_name IS NOT NULL AS in_cohort,
        coalesce(trim(log, E' \t\r\n'), '') <> '' AS marked
    FROM review_queue q
    FULL JOIN build_cohort c USING (ticket_id)
)
SELECT
    ticket_id,
    b.db_type,
    CASE
        WHEN queue_position IS NULL THEN 'unqueued'
        WHEN marked THEN 'reviewed'
        WHEN ticket_id IN (FROM in_rejected_sheets) THEN 'rejected_sheet'
        WHEN in_cohort THEN 'unmarked'
        ELSE 'not_returned' END AS review_status,
    tier, losses, check_code, log, com,
    if(marked, NULL, DATE '2026-12-31' - resolve_dt::DATE)::INTEGER AS days_waiting,
    if(marked, NULL, row_number() OVER (PARTITION BY b.db_type, marked ORDER BY queue_position)) AS backlog_position
FROM both_lists b
LEFT JOIN tickets USING (ticket_id)
WHERE marked OR queue_position IS NOT NULL
