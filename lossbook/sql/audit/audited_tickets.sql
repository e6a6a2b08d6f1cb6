-- Everything the rules and the extract need about each audited ticket.
-- uses: ticket_money, booking_classes, ticket_labels, ticket_fault, ticket_evidence
-- uses: ticket_amounts, payment_markers, refund_markers
SELECT *, route IN ('i2r', 'r2i') OR supplier_type ILIKE '%xpg%' AS crosses
FROM ticket_money
JOIN tickets USING (ticket_id)
JOIN (SELECT * EXCLUDE (status) FROM bookings JOIN booking_classes USING (item_id)) ON item_id = order_item_id
JOIN ticket_labels USING (ticket_id)
JOIN ticket_fault USING (ticket_id)
JOIN ticket_evidence USING (ticket_id)
JOIN ticket_amounts USING (ticket_id)
JOIN payment_markers USING (ticket_id)
JOIN refund_markers USING (ticket_id)
