-- uses: adjusted_loss_states, loss_ledger, described_tickets
WITH changes AS (
    SELECT s.*, date_trunc('week', s.state_date)::DATE AS week_start
    FROM adjusted_loss_states s
    LEFT JOIN loss_ledger l ON l.ticket_id = s.ticket_id AND l.state_date = s.state_date
    QUALIFY l.change_no IS NOT NULL
        OR s.payout <> lag(s.payout, 1, 0) OVER (PARTITION BY s.ticket_id ORDER BY s.state_date)
),
first_week AS (
    SELECT * FROM changes QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY week_start, state_date DESC) = 1
)
SELECT
    ticket_id, state_date, week_start, payout, losses,
    round(adj_losses, 2)::DECIMAL(30, 2) AS adj_losses,
    category, order_id, supplier_id, brand, route, owner, team_name, ticket_link
FROM first_week
JOIN described_tickets USING (ticket_id)
WHERE state_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31' AND losses = 0 AND payout > 0
