-- Each ticket that has a booking, once per active payment or once with nulls if it has none.
-- uses: current_payments, pair_rates
SELECT
    t.ticket_id,
    p.* EXCLUDE (ticket_id),
    p.payment_method ILIKE '%credit line%' AS credit,
    p.amount * r.rate AS base
FROM tickets t
JOIN bookings b ON b.item_id = t.order_item_id
LEFT JOIN current_payments p ON p.ticket_id = t.ticket_id AND p.is_active AND p.eligible
LEFT JOIN pair_rates r ON r.rate_day = b.created_at::DATE AND r.currency_from = p.currency AND r.currency_to = 'RUB'
