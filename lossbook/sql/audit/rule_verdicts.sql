-- The deciding rule of each audited ticket.
-- uses: true_rules
SELECT ticket_id, arg_min(code, place) AS code, arg_min(silent, place) AS silent
FROM true_rules
GROUP BY ticket_id
