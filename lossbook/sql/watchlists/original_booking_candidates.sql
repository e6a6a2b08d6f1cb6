-- uses: unlinked_bookings
WITH stays AS (
    SELECT *, nullif(regexp_replace(lower(trim(guest_name, E' \t\r\n')), '[ \t\r\n]+', ' ', 'g'), '') AS guest
    FROM bookings
)
SELECT
    u.item_id,
    count(o.item_id) OVER (PARTITION BY u.item_id) AS candidates,
    o.item_id AS original_item_id,
    (abs(o.arrival_date - u.arrival_date) + abs(o.departure_date - u.departure_date))::INTEGER AS day_gap
FROM (FROM stays SEMI JOIN unlinked_bookings USING (item_id)) u
LEFT JOIN (FROM stays WHERE contract_id IS NULL OR contract_id NOT BETWEEN 901 AND 904) o
    ON o.guest = u.guest AND o.created_at < u.created_at
    AND abs(o.arrival_date - u.arrival_date) <= 3 AND abs(o.departure_date - u.departure_date) <= 3
QUALIFY row_number() OVER (PARTITION BY u.item_id ORDER BY day_gap, o.created_at DESC, o.item_id) = 1
