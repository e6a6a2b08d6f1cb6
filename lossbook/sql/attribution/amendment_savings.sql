-- uses: review_windows, pair_rates
SELECT
    w.study, w.ticket_id, a.amendment_id,
    CASE
        WHEN a.supplier_penalty IS NULL AND coalesce(a.amount_buy, 0) = 0 THEN 0
        WHEN a.supplier_penalty = 0 THEN round(b.amount_buy * rate, 2)
        ELSE round((b.original_amount_buy - coalesce(a.supplier_penalty, a.amount_buy)) * rate, 2)
    END::DECIMAL(30, 2) AS saved_usd
FROM review_windows w
JOIN amendments a ON a.ticket_id = w.ticket_id AND a.created_dt::DATE BETWEEN first_day AND last_day
LEFT JOIN bookings b ON b.item_id = a.order_item_id
LEFT JOIN pair_rates ON rate_day = a.created_dt::DATE AND currency_from = b.buy_currency AND currency_to = 'USD'
WHERE weeks = 1 AND a.created_by_id = 7001 AND a.is_row_deleted IS FALSE
QUALIFY row_number() OVER (PARTITION BY w.study, w.ticket_id ORDER BY a.created_dt DESC, a.amendment_id DESC) = 1
