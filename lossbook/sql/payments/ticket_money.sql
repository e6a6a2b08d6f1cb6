-- uses: counted_payments
SELECT
    t.ticket_id,
    t.resolve_dt::DATE AS resolve_date,
    coalesce(sum(p.usd) FILTER (p.paid), 0)::DECIMAL(30, 2) AS payout,
    coalesce(sum(p.usd) FILTER (p.received), 0)::DECIMAL(30, 2) AS refund,
    (payout - refund)::DECIMAL(30, 2) AS losses
FROM tickets t
LEFT JOIN counted_payments p ON p.ticket_id = t.ticket_id
WHERE t.product = 'Hotel'
    AND t.category IN ('Incident', 'Complaint')
    AND t.resolve_dt::DATE BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
    AND (p.payment_id IS NOT NULL OR t.ticket_id IN (
        SELECT ticket_id
        FROM amendments
        WHERE is_row_deleted IS NOT TRUE
            AND (amount_buy IS NOT NULL OR amount_sell IS NOT NULL OR supplier_penalty IS NOT NULL)))
GROUP BY t.ticket_id, t.resolve_dt
