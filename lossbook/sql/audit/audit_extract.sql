-- uses: audited_tickets, rule_verdicts, ticket_owner_team
SELECT
    resolve_date, ticket_id, order_id, payout, refund, losses, brand, supplier_id, business_unit,
    category, ticket_type, subtype, source, cause, cause_comment, owner, team_name, has_dispute,
    partner_region, perimeter, route,
    if(supplier_id = 'XPG' AND regexp_full_match(external_id, '[0-9]{1,18}'), external_id, NULL)::BIGINT AS external_id,
    'https://' || db_type || '.example.com/tickets/' || ticket_id AS ticket_link,
    if(silent, NULL, code) AS check_code,
    segment, db_type
FROM audited_tickets
JOIN rule_verdicts USING (ticket_id)
JOIN ticket_owner_team USING (ticket_id)
