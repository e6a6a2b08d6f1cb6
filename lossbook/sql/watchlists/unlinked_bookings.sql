SELECT
    item_id,
    'https://global.example.com/orders/' || order_id AS order_link,
    created_at::DATE AS created_date,
    arrival_date, departure_date, amount_sell_usd, status, hotel_id, hotel_name, supplier_id, partner_order_ref,
    contract_name
FROM bookings
WHERE contract_id IN (901, 902, 903, 904) AND status = 'completed' AND perimeter = 'global'
    AND created_at::DATE BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
    AND (parent_item_id IS NULL OR parent_link_deleted)
