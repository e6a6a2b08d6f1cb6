-- The three extracts over the share of the tables that belongs to the one perimeter in `warehouse`.
-- uses: own_tickets as tickets, own_payment_history as payment_history, own_dispute_history as dispute_history
-- uses: own_amendments as amendments, own_ticket_comments as ticket_comments, own_ticket_mail as ticket_mail
-- uses: audit_extract, cancelled_extract, unlinked_bookings
WITH cases (extract_name, case_id, case_date, amount, link, supplier_id, route, owner, check_code) AS (
    SELECT 'audit', ticket_id, resolve_date, losses, ticket_link, supplier_id, route, owner, check_code
    FROM audit_extract
    UNION ALL
    SELECT 'cancelled', ticket_id, cancelled_at::DATE, losses, ticket_link, supplier_id, route, owner, NULL
    FROM cancelled_extract
    UNION ALL
    SELECT 'unlinked', item_id, created_date, amount_sell_usd, order_link, supplier_id, NULL, NULL, NULL
    FROM unlinked_bookings
)
SELECT * REPLACE (amount::DECIMAL(30, 2) AS amount)
FROM warehouse
JOIN cases ON db_type = 'global' OR extract_name <> 'unlinked'
