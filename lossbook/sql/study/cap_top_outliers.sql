-- uses: capped_outcomes
SELECT study, ticket_id, net, gross, mail_sum, dispute_sum, capped FROM capped_outcomes WHERE method = 'top_run'
