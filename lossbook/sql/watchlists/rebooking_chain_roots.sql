-- Walks one link at a time, and stops when a walk returns to a booking it has passed.
WITH RECURSIVE links AS (
    SELECT item_id, parent_item_id FROM bookings WHERE parent_item_id IS NOT NULL AND parent_link_deleted IS NOT TRUE
),
walks AS (
    SELECT item_id, parent_item_id AS reached, [item_id] AS passed FROM links
    UNION ALL
    SELECT w.item_id, l.parent_item_id, list_append(passed, reached)
    FROM walks w
    JOIN links l ON l.item_id = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (
    SELECT * FROM walks WHERE reached NOT IN (SELECT item_id FROM links)
)
SELECT
    l.item_id,
    CASE WHEN reached IS NULL THEN 'loop' WHEN b.item_id IS NULL THEN 'missing' ELSE 'root' END AS outcome,
    reached AS root_item_id,
    b.order_id AS root_order_id,
    len(passed)::INTEGER AS depth
FROM links l
LEFT JOIN ends e ON e.item_id = l.item_id
LEFT JOIN bookings b ON b.item_id = reached
