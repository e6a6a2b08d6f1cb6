-- uses: closing_dispute_days, closing_ticket_days, described_tickets
WITH rates AS (
    SELECT
        state_date AS valid_from, party_type, party_name,
        count(*) AS disputes,
        coalesce(round(decimal_division(
            round(sum(if(status = 'Refunded', sum_usd, 0)), 3)::DECIMAL(18, 3),
            nullif(round(sum(if(status IN ('Refunded', 'Not refunded'), sum_usd, 0)), 3), 0)::DECIMAL(18, 3),
            20), 3), 0)::DECIMAL(20, 3) AS rate
    FROM closing_dispute_days
    WHERE sum_usd IS NOT NULL
    GROUP BY state_date, party_type, party_name
    HAVING disputes > 30 AND rate BETWEEN 0 AND 1 AND 1.96 * sqrt(abs(rate * (1 - rate))::DOUBLE / disputes) < 0.1
),
exposure AS (
    SELECT
        ticket_id, state_date,
        round(coalesce(sum(sum_usd) FILTER (status = 'Refunded'), 0), 3)::DECIMAL(24, 3) AS refunded,
        round(coalesce(sum(sum_usd) FILTER (status = 'Pending'), 0), 3)::DECIMAL(24, 3) AS pending,
        round(coalesce(sum(sum_usd) FILTER (status = 'Not refunded'), 0), 3)::DECIMAL(24, 3) AS rejected,
        round(coalesce(sum(sum_usd) FILTER (status = 'Frozen'), 0), 3)::DECIMAL(24, 3) AS frozen,
        round(coalesce(sum(sum_usd * (1 - coalesce(rate, 0.65))) FILTER (status = 'Pending'), 0), 3)::DECIMAL(24, 3)
            AS pending_adj
    FROM closing_dispute_days
    LEFT JOIN rates USING (valid_from, party_type, party_name)
    GROUP BY ALL
),
states AS (
    SELECT
        ticket_id, state_date, losses,
        CASE
            WHEN (source IN ('TPP', 'Metasearch') AND losses > 0) IS NOT TRUE THEN losses
            WHEN pending IS NULL AND state_date - anchor <= 14 THEN losses * (1 - coalesce(rate, 0.65))
            WHEN pending > 0 THEN payout - (pending - pending_adj + saved + refunded)
            ELSE losses
        END::DECIMAL(33, 9) AS adjusted,
        adjusted - coalesce(frozen, 0) AS unfrozen
    FROM closing_ticket_days t
    LEFT JOIN exposure USING (ticket_id, state_date)
    LEFT JOIN rates r ON r.valid_from = t.valid_from AND r.party_name = t.party
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id, compensation_date, payout, losses, saved, source, party, anchor,
            refunded, pending, rejected, frozen
        ORDER BY state_date, r.disputes DESC, r.party_type NULLS LAST) = 1
),
changes AS (
    SELECT *
    FROM states
    WINDOW by_date AS (PARTITION BY ticket_id ORDER BY state_date)
    QUALIFY round(losses - lag(losses, 1, 0) OVER by_date) <> 0
        OR round(adjusted - lag(adjusted, 1, 0) OVER by_date) <> 0
        OR round(unfrozen - lag(unfrozen, 1, 0) OVER by_date) <> 0
)
SELECT
    ticket_id,
    date_trunc('week', resolve_dt)::DATE AS closed_week,
    state_date,
    rank() OVER (PARTITION BY ticket_id ORDER BY date_trunc('week', state_date))::INTEGER AS min_weekly_change_counter,
    round(losses)::DECIMAL(30, 0) AS losses,
    round(adjusted)::DECIMAL(30, 0) AS adj_losses,
    resolve_dt, category, source, owner, team_name, ticket_link
FROM changes
JOIN described_tickets USING (ticket_id)
WHERE resolve_dt::DATE BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' AND state_date < closed_week
QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY state_date DESC) = 1
