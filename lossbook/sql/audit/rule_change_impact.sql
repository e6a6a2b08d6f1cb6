-- uses: audited_tickets, true_rules, rule_verdicts
WITH edited AS (
    SELECT ticket_id, place, code FROM true_rules WHERE code NOT IN ('1.6', '1.11', '2.8')
    UNION ALL
    SELECT ticket_id, 6, '1.6' FROM audited_tickets WHERE segment = 'TPP' AND 100 * received_base > 102 * sell_base
    UNION ALL
    SELECT ticket_id, 11.5, '2.16' FROM audited_tickets WHERE segment = 'DIRECT' AND partial_refund AND NOT has_amend
)
SELECT code AS old_code, new_code, count(*) AS tickets, sum(losses)::DECIMAL(30, 2) AS losses
FROM audited_tickets
JOIN rule_verdicts USING (ticket_id)
JOIN (SELECT ticket_id, arg_min(code, place) AS new_code FROM edited GROUP BY ticket_id) USING (ticket_id)
GROUP BY ALL
