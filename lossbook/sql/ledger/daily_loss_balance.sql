-- uses: ledger_days, ticket_loss_timeline, dispute_timeline
WITH booked AS (
    SELECT
        state_date,
        count(*) FILTER (t.losses <> 0) AS loss_tickets,
        coalesce(sum(t.payout), 0)::DECIMAL(30, 2) AS payout,
        coalesce(sum(t.losses), 0)::DECIMAL(30, 2) AS losses
    FROM ledger_days
    LEFT JOIN ticket_loss_timeline t ON valid_from <= state_date AND state_date < valid_to
    GROUP BY state_date
),
disputed AS (
    SELECT state_date, count(dispute_id) AS pending_disputes, round(coalesce(sum(sum_usd), 0), 2)::DECIMAL(30, 2)
        AS pending
    FROM ledger_days
    LEFT JOIN (FROM dispute_timeline WHERE is_active AND status = 'Pending')
        ON valid_from <= state_date AND state_date < valid_to
    GROUP BY state_date
)
SELECT * FROM booked JOIN disputed USING (state_date)
