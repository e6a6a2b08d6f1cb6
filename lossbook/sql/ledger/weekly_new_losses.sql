-- uses: weekly_loss_rollup, described_tickets, complaint_source_remap
SELECT
    ticket_id, state_date, week_start, losses, adj_losses, has_dispute, category, order_id,
    upper(supplier_id) AS supplier_id,
    t.brand, channel, route, owner, team_name, ticket_link,
    coalesce(c.problem_source, t.source) AS problem_source,
    CASE
        WHEN c.remapped THEN 'Consolidator'
        WHEN t.source = 'Hotel (Extr)' THEN 'Wholesaler'
        WHEN t.source IN ('Client', 'Partner', 'Guest') THEN coalesce(unit, 'unknown')
        ELSE 'Consolidator'
    END AS business_unit
FROM weekly_loss_rollup
JOIN described_tickets t USING (ticket_id)
LEFT JOIN complaint_source_remap c USING (ticket_id)
WHERE min_weekly_change_counter = 1 AND state_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
