-- uses: weekly_new_losses, zero_loss_extract, closed_extract, audit_extract, review_queue
WITH listed AS (
    SELECT
        ticket_id,
        main_week IS NOT NULL AS in_main,
        zero_week IS NOT NULL AS in_zero,
        closed_week IS NOT NULL AS in_closed,
        resolve_date IS NOT NULL AS in_audit,
        greatest(main_week, zero_week, closed_week) + 7 AS old_date,
        resolve_date + CASE isodow(resolve_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS new_date,
        (old_date - new_date)::INTEGER AS days_sooner,
        tier,
        CASE
            WHEN old_date IS NULL THEN if(tier IS NULL, 'listed_only', 'added')
            WHEN tier IS NOT NULL THEN 'kept'
            WHEN in_audit THEN 'below_threshold'
            ELSE 'dropped' END AS outcome
    FROM (SELECT ticket_id, week_start AS main_week FROM weekly_new_losses)
    FULL JOIN (SELECT ticket_id, week_start AS zero_week FROM zero_loss_extract) USING (ticket_id)
    FULL JOIN (SELECT ticket_id, closed_week FROM closed_extract) USING (ticket_id)
    FULL JOIN (SELECT ticket_id, resolve_date FROM audit_extract) USING (ticket_id)
    LEFT JOIN (SELECT ticket_id, tier FROM review_queue) USING (ticket_id)
)
SELECT
    listed.*,
    CASE
        WHEN listed.outcome <> 'dropped' THEN NULL
        WHEN product IS DISTINCT FROM 'Hotel' THEN 'product'
        WHEN category IN ('Incident', 'Complaint') IS NOT TRUE THEN 'category'
        WHEN resolve_dt IS NULL THEN 'open'
        WHEN resolve_dt::DATE NOT BETWEEN '2025-01-01' AND '2026-12-31' THEN 'period'
        WHEN item_id IS NULL THEN 'no_booking'
        ELSE 'no_money' END AS drop_reason
FROM listed
JOIN tickets USING (ticket_id)
LEFT JOIN bookings ON item_id = order_item_id
