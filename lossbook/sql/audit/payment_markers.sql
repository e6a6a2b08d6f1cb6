-- uses: ticket_payments, transit_payments
SELECT
    p.ticket_id,
    count(p.payment_id) AS n_payments,
    count(*) FILTER (paid AND payment_type = 'Additional payment' AND credit) > 0 AS topup,
    count(*) FILTER (received AND payment_type = 'Refund') > 0 AS has_refund,
    count(amount) FILTER (received AND credit) > 0 AS credit_received,
    count(*) FILTER (paid AND payment_party_type = 'Client') > 0 AS paid_client,
    count(*) FILTER (paid AND payment_party_type <> 'Client') > 0 AS paid_non_client,
    coalesce(bool_and(is_business_decision IS TRUE) FILTER (paid), false) AS all_business,
    coalesce(bool_and(is_dispute IS TRUE) FILTER (paid AND transit.payment_id IS NULL), false) AS all_disputed,
    sum(if(paid, amount, 0))::DECIMAL(30, 2) AS paid_raw,
    sum(if(received, amount, 0))::DECIMAL(30, 2) AS received_raw,
    sum(if(paid, base, 0)) AS paid_base,
    sum(if(received, base, 0)) AS received_base,
    sum(if(paid AND payment_type = 'Additional payment' AND credit, base, 0)) AS topup_base,
    sum(if(received AND payment_type = 'Refund' AND credit, base, 0)) AS credit_refund_base
FROM ticket_payments p
LEFT JOIN transit_payments transit ON transit.payment_id = p.payment_id
GROUP BY p.ticket_id
