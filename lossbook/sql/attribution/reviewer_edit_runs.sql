WITH versions AS (
    SELECT
        *,
        count(*) FILTER (modified_by_id IS DISTINCT FROM 7001)
            OVER (PARTITION BY ticket_id ORDER BY modified_dt, row_version_id) AS interruptions
    FROM (SELECT DISTINCT * FROM ticket_history)
),
runs AS (
    SELECT
        ticket_id,
        row_number() OVER (PARTITION BY ticket_id ORDER BY interruptions) AS run_no,
        min(modified_dt) AS started_at,
        max(modified_dt) AS ended_at,
        count(*) AS edits,
        last(losses_sum ORDER BY modified_dt, row_version_id) AS losses_after
    FROM versions
    WHERE modified_by_id = 7001
    GROUP BY ticket_id, interruptions
)
SELECT
    r.* EXCLUDE (losses_after),
    coalesce(b.losses_sum, 0) AS losses_before,
    losses_after,
    (losses_after - losses_before)::DECIMAL(30, 2) AS losses_delta
FROM runs r
LEFT JOIN (FROM versions WHERE modified_by_id <> 7001) b ON b.ticket_id = r.ticket_id AND b.modified_dt < started_at
QUALIFY row_number() OVER (PARTITION BY r.ticket_id, run_no ORDER BY b.modified_dt DESC, b.row_version_id DESC) = 1
