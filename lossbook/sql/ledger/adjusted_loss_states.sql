-- Looks at every ticket on every day, where the job looks only at the days on which something can move.
-- uses: ledger_days, ticket_loss_timeline, dispute_exposure, recovery_rates
WITH ticket_days AS (
    SELECT *, state_date - anchor > 14 AS expired
    FROM ledger_days
    JOIN ticket_loss_timeline ON valid_from <= state_date AND state_date < valid_to
),
first_days AS (
    SELECT t.*, coalesce(e.has_dispute, false) AS has_dispute, e.refunded, e.pending, e.frozen, e.pending_adj
    FROM ticket_days t
    ASOF LEFT JOIN dispute_exposure e ON e.ticket_id = t.ticket_id AND t.state_date >= e.state_date
    QUALIFY row_number() OVER (
        PARTITION BY t.ticket_id, compensation_date, payout, losses, saved, source, party, anchor,
            refunded, pending, rejected, frozen, expired
        ORDER BY t.state_date) = 1
),
rates_by_name AS (
    SELECT state_date AS rate_day, party_name, rate
    FROM recovery_rates
    QUALIFY row_number() OVER (PARTITION BY state_date, party_name ORDER BY disputes DESC, party_type NULLS LAST) = 1
)
SELECT
    ticket_id, state_date, source, has_dispute, expired, payout, losses, frozen, pending_adj,
    CASE
        WHEN (source IN ('TPP', 'Hotel service', 'Metasearch') AND losses > 0) IS NOT TRUE THEN losses
        WHEN NOT has_dispute AND NOT expired THEN (losses * (1 - coalesce(rate, 0.65)))::DECIMAL(33, 5)
        WHEN pending > 0 THEN (payout - (pending - pending_adj + saved + refunded))::DECIMAL(33, 5)
        ELSE losses
    END::DECIMAL(33, 5) AS adj_losses
FROM first_days
LEFT JOIN rates_by_name ON rate_day = valid_from AND party_name = party
