-- Each ticket with its booking, if it has one, its owner and its link.
-- uses: booking_classes, booking_parties, ticket_owner_team
SELECT *, 'https://' || db_type || '.example.com/tickets/' || ticket_id AS ticket_link
FROM tickets
JOIN ticket_owner_team USING (ticket_id)
LEFT JOIN (
    SELECT * EXCLUDE (status) FROM bookings JOIN booking_classes USING (item_id) JOIN booking_parties USING (item_id)
) ON item_id = order_item_id
