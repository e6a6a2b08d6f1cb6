-- uses: dispute_timeline, recovery_rates
WITH turning_days AS (
    SELECT DISTINCT ticket_id, unnest([valid_from, valid_to]) AS state_date FROM dispute_timeline
),
rated AS (
    SELECT d.*, coalesce(d.sum_usd, 0) AS amount, coalesce(r.rate, 0.65) AS rate
    FROM dispute_timeline d
    LEFT JOIN recovery_rates r
        ON r.state_date = d.valid_from AND r.party_type = d.party_type AND r.party_name = d.party_name
    WHERE d.is_active
)
SELECT
    t.ticket_id,
    t.state_date,
    count(amount) > 0 AS has_dispute,
    round(sum(amount * if(status = 'Refunded', 1, 0)), 2)::DECIMAL(30, 2) AS refunded,
    round(sum(amount * if(status = 'Pending', 1, 0)), 2)::DECIMAL(30, 2) AS pending,
    round(sum(amount * if(status = 'Not refunded', 1, 0)), 2)::DECIMAL(30, 2) AS rejected,
    round(sum(amount * if(status = 'Frozen', 1, 0)), 2)::DECIMAL(30, 2) AS frozen,
    round(sum(amount * if(status = 'Pending', 1 - rate, 0)), 2)::DECIMAL(30, 2) AS pending_adj
FROM turning_days t
LEFT JOIN rated d ON d.ticket_id = t.ticket_id AND d.valid_from <= t.state_date AND t.state_date < d.valid_to
WHERE t.state_date <= DATE '2026-12-31'
GROUP BY ALL
