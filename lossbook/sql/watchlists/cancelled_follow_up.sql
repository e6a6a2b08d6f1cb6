-- uses: cancelled_extract
WITH judged AS (
    SELECT
        ticket_id, c.db_type, c.cancelled_at, losses, owner,
        count(b.item_id) AS alternatives,
        count(b.item_id) FILTER (b.status IS DISTINCT FROM 'cancelled') AS open_alternatives,
        CASE
            WHEN losses_sum <= 0 THEN 'returned'
            WHEN alternatives > 0 AND open_alternatives = 0 THEN 'alternative_cancelled'
            ELSE 'pending' END AS outcome
    FROM cancelled_extract c
    JOIN tickets t USING (ticket_id)
    LEFT JOIN bookings b
        ON b.parent_item_id = t.order_item_id AND b.item_id <> t.order_item_id AND parent_link_deleted IS NOT TRUE
    GROUP BY ticket_id, c.db_type, c.cancelled_at, losses, owner, losses_sum
)
SELECT
    *,
    if(outcome = 'pending', DATE '2026-12-31' - cancelled_at::DATE, NULL)::INTEGER AS days_pending,
    min(if(outcome = 'pending', cancelled_at::DATE, NULL)) OVER (PARTITION BY db_type) AS next_start
FROM judged
