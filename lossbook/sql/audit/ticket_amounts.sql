-- uses: booking_classes, pair_rates
WITH latest AS (
    SELECT *
    FROM amendments
    WHERE is_row_deleted IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY created_dt DESC, amendment_id DESC) = 1
)
SELECT
    t.ticket_id,
    a.amendment_id IS NOT NULL AS has_amend,
    a.amount_buy AS amend_buy,
    a.supplier_penalty AS amend_penalty,
    a.is_synced AS amend_synced,
    b.original_amount_sell * sell.rate AS sell_base,
    b.original_amount_buy * buy.rate AS buy_base,
    a.amount_buy * buy.rate AS amend_buy_base,
    if(a.amount_buy IS NULL AND c.segment = 'TPP', a.supplier_penalty, a.amount_buy) * buy.rate AS effective_buy_base
FROM tickets t
JOIN bookings b ON b.item_id = t.order_item_id
JOIN booking_classes c ON c.item_id = b.item_id
LEFT JOIN latest a ON a.ticket_id = t.ticket_id
LEFT JOIN pair_rates sell
    ON sell.rate_day = b.created_at::DATE AND sell.currency_from = b.sell_currency AND sell.currency_to = 'RUB'
LEFT JOIN pair_rates buy
    ON buy.rate_day = b.created_at::DATE AND buy.currency_from = b.buy_currency AND buy.currency_to = 'RUB'
