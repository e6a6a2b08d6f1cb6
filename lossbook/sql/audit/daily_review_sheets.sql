-- uses: audit_extract
WITH dated AS (
    SELECT
        *,
        resolve_date + CASE isodow(resolve_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS run_date,
        CASE WHEN losses >= 500 THEN 1 WHEN losses <= -50 THEN 2 WHEN check_code IS NOT NULL THEN 3 END AS tier
    FROM audit_extract
)
SELECT
    concat_ws('_', run_date - if(isodow(run_date) = 1, 3, 1), run_date - 1, 'audit.csv') AS file_name,
    row_number() OVER (
        PARTITION BY run_date ORDER BY tier NULLS LAST, if(tier = 2, losses, -losses), ticket_id)::INTEGER AS row_no,
    ticket_id,
    resolve_date AS state_date,
    ticket_link,
    if(db_type IN ('ru', 'global'), db_type, NULL) AS db_type,
    tier, losses, check_code,
    nullif(cause_comment, '') AS cause_comment,
    NULL::VARCHAR AS log,
    NULL::VARCHAR AS com
FROM dated
