WITH branded AS (
    SELECT c.*, if(b.brand_name = 'whitelabel', 'B2C Ru', b.brand_name) AS brand
    FROM complaint_intake c
    LEFT JOIN bookings b ON b.item_id = c.order_item_id
)
SELECT
    c.ticket_id, c.ticket_type, c.subtype, c.source, c.cause, c.brand, r.route_id,
    coalesce(if(c.brand IN ('B2C Ru', 'B2C Int'), r.b2c_source, r.other_source), c.source) AS problem_source
FROM branded c
LEFT JOIN complaint_routes r
    ON r.ticket_type = c.ticket_type AND r.cause = c.cause
    AND (r.subtype IS NULL OR r.subtype = c.subtype) AND (r.source IS NULL OR r.source = c.source)
QUALIFY row_number() OVER (PARTITION BY c.ticket_id ORDER BY r.route_id) = 1
