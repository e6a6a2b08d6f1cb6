-- uses: bucketed_tickets
WITH judged AS (
    SELECT policy, t.*, losses <= low OR losses >= high AS taken
    FROM (VALUES ('all', 0, 0), ('option_1', -30, 700), ('option_2', -0.01, 500),
        ('adopted', -50, 500)) p(policy, low, high)
    LEFT JOIN bucketed_tickets t ON true
),
totals AS (
    SELECT
        policy,
        count(*) FILTER (taken) AS reviewed,
        reviewed / 13 AS per_month,
        reviewed / 56 AS per_week,
        1 - reviewed / nullif(count(ticket_id), 0) AS reduction,
        coalesce(sum(gross) FILTER (NOT taken), 0)::DECIMAL(30, 2) AS missed_gross,
        coalesce(sum(net) FILTER (NOT taken), 0)::DECIMAL(30, 2) AS missed_net,
        missed_net / 13 AS missed_net_per_month
    FROM judged
    GROUP BY policy
)
SELECT t.*, t.reviewed - b.reviewed AS extra_reviewed, (t.missed_net - b.missed_net)::DECIMAL(30, 2) AS extra_missed_net
FROM totals t
JOIN totals b ON b.policy = 'option_1'
