WITH last_versions AS (
    SELECT *, round(coalesce(losses_sum, 0) * coalesce(losses_rate, 1)::DECIMAL(20, 8), 2) AS losses
    FROM ticket_history
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY modified_dt DESC, row_version_id DESC) = 1
)
SELECT
    coalesce(t.ticket_id, h.ticket_id) AS ticket_id,
    CASE
        WHEN h.ticket_id IS NULL THEN 'no_history'
        WHEN t.ticket_id IS NULL THEN 'no_ticket'
        WHEN coalesce(t.compensation_sum, 0) <> coalesce(h.compensation_sum, 0) OR coalesce(t.losses_sum, 0) <> h.losses
            THEN 'stale'
    END AS problem,
    if(t.ticket_id IS NULL, NULL, coalesce(t.losses_sum, 0))::DECIMAL(30, 2) AS current_losses,
    h.losses::DECIMAL(30, 2) AS history_losses,
    h.modified_dt AS last_version_at
FROM tickets t
FULL JOIN last_versions h ON h.ticket_id = t.ticket_id
WHERE problem IS NOT NULL
