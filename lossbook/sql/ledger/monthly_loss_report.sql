-- uses: loss_ledger
SELECT
    *,
    (sum(losses_delta) OVER so_far)::DECIMAL(30, 2) AS losses_balance,
    (sum(adj_losses_delta) OVER so_far)::DECIMAL(30, 2) AS adj_losses_balance
FROM (
    SELECT
        report_month,
        coalesce(source, 'Empty') AS source,
        count(*) AS changes,
        count(DISTINCT ticket_id) AS tickets,
        count(*) FILTER (change_no = 1) AS new_tickets,
        sum(losses_delta)::DECIMAL(30, 2) AS losses_delta,
        sum(adj_losses_delta)::DECIMAL(30, 2) AS adj_losses_delta
    FROM loss_ledger
    GROUP BY ALL)
WINDOW so_far AS (PARTITION BY source ORDER BY report_month)
