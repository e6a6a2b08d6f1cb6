-- uses: loss_ledger, adjusted_loss_states
SELECT
    ticket_id, week_start, state_date,
    min(change_no) OVER ticket_week AS min_weekly_change_counter,
    (count(*) OVER ticket_week)::INTEGER AS changes,
    s.payout, l.losses, l.adj_losses, l.has_dispute,
    (sum(losses_delta) OVER ticket_week)::DECIMAL(30, 2) AS week_losses_delta,
    (sum(adj_losses_delta) OVER ticket_week)::DECIMAL(30, 2) AS week_adj_losses_delta
FROM loss_ledger l
JOIN adjusted_loss_states s USING (ticket_id, state_date)
WINDOW ticket_week AS (PARTITION BY ticket_id, week_start)
QUALIFY state_date = max(state_date) OVER ticket_week
