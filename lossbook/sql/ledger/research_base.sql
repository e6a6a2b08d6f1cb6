-- uses: weekly_loss_rollup, described_tickets
SELECT
    ticket_id,
    state_date AS report_dt,
    date_trunc('month', state_date)::DATE AS report_month,
    week(state_date)::INTEGER AS report_week,
    changes, losses, week_losses_delta, adj_losses, week_adj_losses_delta, category, cause,
    upper(supplier_id) AS supplier_id,
    hotel_id, country, contract_name, brand, channel
FROM weekly_loss_rollup
JOIN described_tickets USING (ticket_id)
WHERE min_weekly_change_counter = 1 AND state_date BETWEEN DATE '2025-03-31' AND DATE '2026-05-03'
