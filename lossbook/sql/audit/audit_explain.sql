-- uses: audited_tickets, rule_verdicts
SELECT
    ticket_id, segment, status, losses,
    if(status NOT IN ('Closed', 'Terminated'), 'not closed', code) AS verdict,
    verdict <> 'not closed' AND NOT silent AS is_alert
FROM audited_tickets
JOIN rule_verdicts USING (ticket_id)
