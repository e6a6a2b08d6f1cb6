-- uses: correction_dataset, window_outcomes, window_flags, amendment_savings
WITH flagged AS (
    SELECT study, weeks, ticket_id, sum(paid_base)::DECIMAL(24, 10) AS flagged_base
    FROM window_flags
    WHERE is_active
    GROUP BY ALL
)
SELECT
    ticket_id, c.state_date, losses, brand, amount_sell, c.gross, c.net, mail_count, mail_sum,
    if(flagged_base IS NULL, 0, 1) AS dispute_count,
    round(decimal_division(flagged_base, dollar_rate, 16), 2)::DECIMAL(30, 2) AS dispute_sum,
    if(amendment_id IS NULL, 0, 1) AS ora_count,
    saved_usd AS ora_sum
FROM window_outcomes
JOIN correction_dataset c USING (ticket_id)
LEFT JOIN flagged USING (study, weeks, ticket_id)
LEFT JOIN amendment_savings USING (study, ticket_id)
WHERE weeks = 1 AND study = 'research'
