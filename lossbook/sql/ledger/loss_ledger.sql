-- uses: adjusted_loss_states
WITH measured AS (
    SELECT *, adj_losses - coalesce(frozen, 0) AS unfrozen, coalesce(pending_adj, 0) AS at_risk
    FROM adjusted_loss_states
),
differenced AS (
    SELECT
        ticket_id, state_date, source, has_dispute,
        losses,
        (losses - lag(losses, 1, 0) OVER by_date)::DECIMAL(30, 2) AS losses_delta,
        round(m.adj_losses, 2)::DECIMAL(30, 2) AS adj_losses,
        round(m.adj_losses - lag(m.adj_losses, 1, 0) OVER by_date, 2)::DECIMAL(30, 2) AS adj_losses_delta,
        round(unfrozen, 2)::DECIMAL(30, 2) AS adj_less_frozen,
        round(unfrozen - lag(unfrozen, 1, 0) OVER by_date, 2)::DECIMAL(30, 2) AS adj_less_frozen_delta,
        at_risk AS pending_adj,
        if(has_dispute, at_risk - lag(at_risk, 1, 0) OVER by_date, NULL)::DECIMAL(30, 2) AS pending_adj_delta
    FROM measured m
    WINDOW by_date AS (PARTITION BY ticket_id ORDER BY state_date)
)
SELECT
    ticket_id,
    state_date,
    row_number() OVER (PARTITION BY ticket_id ORDER BY state_date)::INTEGER AS change_no,
    date_trunc('week', state_date)::DATE AS week_start,
    date_trunc('month', state_date)::DATE AS report_month,
    * EXCLUDE (ticket_id, state_date)
FROM differenced
WHERE losses_delta <> 0 OR adj_losses_delta <> 0 OR adj_less_frozen_delta <> 0 OR pending_adj_delta <> 0
