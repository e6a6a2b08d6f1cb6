-- uses: window_outcomes, booking_classes
SELECT
    o.ticket_id,
    state_date,
    date_trunc('month', state_date)::DATE AS report_month,
    week(state_date)::INTEGER AS report_week,
    if(h.ticket_id IS NULL, NULL, round(decimal_division(
        (coalesce(h.losses_sum, 0) * coalesce(h.losses_rate, 1)::DECIMAL(20, 8))::DECIMAL(24, 10), dollar_rate, 16), 2)
    )::DECIMAL(30, 2) AS losses,
    coalesce(brand_label, 'Other') AS brand,
    gross,
    net
FROM window_outcomes o
LEFT JOIN ticket_history h ON h.ticket_id = o.ticket_id AND h.modified_dt::DATE <= state_date
LEFT JOIN tickets t ON t.ticket_id = o.ticket_id
LEFT JOIN booking_classes ON item_id = t.order_item_id
WHERE weeks = 1 AND study = 'research'
QUALIFY row_number() OVER (PARTITION BY o.ticket_id ORDER BY h.modified_dt DESC, h.row_version_id DESC) = 1
