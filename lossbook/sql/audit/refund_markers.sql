-- uses: booking_classes, ticket_amounts, ticket_payments, payment_markers
WITH refunds AS (
    SELECT * FROM ticket_payments WHERE received AND payment_type = 'Refund'
),
terms AS (
    SELECT
        *,
        buy_base - effective_buy_base AS price_cut,
        -- The buy rate cancels out of the test at cost, which leaves products that fit 38 digits.
        sign(coalesce(nullif(buy_base, 0) / original_amount_buy, nullif(effective_buy_base, 0) / owed, 0))::INTEGER
            * nullif(sign(sell_base), 0)::INTEGER AS direction,
        credit_refund_base * original_amount_buy * direction AS refund_at_cost,
        if(price_cut IS NULL, NULL, (original_amount_buy - owed) * sell_base * direction) AS cut_at_cost
    FROM (
        SELECT
            a.*, m.* EXCLUDE (ticket_id), b.*, c.segment,
            if(a.amend_buy IS NULL AND c.segment = 'TPP', a.amend_penalty, a.amend_buy) AS owed
        FROM tickets t
        JOIN bookings b ON b.item_id = t.order_item_id
        JOIN booking_classes c ON c.item_id = b.item_id
        JOIN ticket_amounts a ON a.ticket_id = t.ticket_id
        JOIN payment_markers m ON m.ticket_id = t.ticket_id)
)
SELECT
    t.ticket_id,
    count(*) FILTER (t.segment = 'TPP' AND r.base < t.sell_base
        OR t.segment = 'DIRECT' AND r.amount < t.original_amount_sell) > 0 AS partial_refund,
    count(*) FILTER (t.segment = 'TPP' AND r.amount = t.original_amount_sell) > 0 AS full_refund,
    count(*) FILTER (t.segment = 'DIRECT' AND r.amount IN (t.original_amount_sell, t.amount_sell)) > 0 AS needs_mail,
    count(*) FILTER (t.status = 'cancelled' AND t.cancelled_at < t.free_cancellation_before
        AND t.paid_raw <> t.received_raw AND NOT (t.n_payments = 1 AND t.paid_client)) > 0 AS cancel_residue,
    bool_or(10 * t.refund_at_cost BETWEEN 9 * t.cut_at_cost AND 11 * t.cut_at_cost
        OR 100 * t.credit_refund_base BETWEEN 95 * t.price_cut AND 105 * t.price_cut) AS in_range
FROM terms t
LEFT JOIN refunds r ON r.ticket_id = t.ticket_id
GROUP BY t.ticket_id
