-- uses: audit_extract
SELECT
    db_type,
    row_number() OVER (PARTITION BY db_type ORDER BY tier, if(tier = 2, losses, -losses), ticket_id) AS queue_position,
    tier, ticket_id, losses, check_code
FROM (
    SELECT *, CASE WHEN losses >= 500 THEN 1 WHEN losses <= -50 THEN 2 WHEN check_code IS NOT NULL THEN 3 END AS tier
    FROM audit_extract)
WHERE tier IS NOT NULL
