-- uses: booking_classes, ticket_owner_team, dollar_rates
WITH first_payouts AS (
    SELECT ticket_id, min(version_created_at) AS first_payout_at
    FROM payment_history
    WHERE is_active AND compensation_type = 'Money paid'
    GROUP BY ticket_id
)
SELECT
    ticket_id,
    b.order_id,
    round(decimal_division(t.losses_sum::DECIMAL(24, 10), dollar_rate, 16), 0)::DECIMAL(30, 0) AS losses,
    b.supplier_id, b.cancellation_reason, b.cancelled_at, first_payout_at, owner, team_name, t.db_type, b.perimeter,
        route,
    if(b.supplier_id = 'XPG' AND regexp_full_match(b.external_id, '[0-9]{1,18}'), b.external_id, NULL)::BIGINT
        AS external_id,
    'https://' || t.db_type || '.example.com/tickets/' || ticket_id AS ticket_link
FROM tickets t
JOIN first_payouts USING (ticket_id)
JOIN ticket_owner_team USING (ticket_id)
JOIN bookings b ON b.item_id = t.order_item_id
JOIN booking_classes USING (item_id)
LEFT JOIN dollar_rates ON rate_day = first_payout_at::DATE
WHERE t.category IN ('Incident', 'Complaint') AND t.compensation_sum > 0
    AND b.status = 'cancelled' AND b.cancellation_reason IN ('user', 'partner')
    AND b.cancelled_at::DATE BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
    AND b.cancelled_at < b.free_cancellation_before AND b.cancelled_at > first_payout_at
