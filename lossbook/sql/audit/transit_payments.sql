-- uses: current_payments
SELECT t.ticket_id, min(p.payment_id) AS payment_id, arg_min(p.paid_sum, p.payment_id) AS paid_sum, count(*)
    AS candidates
FROM tickets t
JOIN bookings b ON b.item_id = t.order_item_id
JOIN current_payments p ON p.ticket_id = t.ticket_id
WHERE p.is_active AND p.eligible AND p.paid AND p.paid_sum <= b.amount_sell
    AND EXISTS (
        FROM current_payments r
        WHERE r.ticket_id = p.ticket_id AND r.is_active AND r.eligible AND r.received AND r.received_sum = p.paid_sum)
GROUP BY t.ticket_id
