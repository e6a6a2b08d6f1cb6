-- uses: base_cohort as review_cohort, savings_dataset
WITH judged AS (
    SELECT
        s.*, adj_losses, policy,
        CASE policy
            WHEN 'all' THEN true
            WHEN 'option_1' THEN b.losses <= -30 OR b.losses >= 700
            WHEN 'option_2' THEN b.losses < 0 OR b.losses >= 500
            ELSE b.losses <= -50 OR b.losses >= 500 END AS taken
    FROM (VALUES ('all'), ('option_1'), ('option_2'), ('adopted')) policies (policy)
    LEFT JOIN (research_base b JOIN savings_dataset s USING (ticket_id)) ON true
)
SELECT
    policy,
    count(ticket_id) FILTER (taken) AS reviewed,
    reviewed / 13 AS per_month,
    reviewed / 56 AS per_week,
    1 - reviewed / nullif(count(ticket_id), 0) AS reduction,
    count(ticket_id) FILTER (NOT taken AND gross > 0) AS missed_errors,
    coalesce(sum(gross) FILTER (NOT taken), 0)::DECIMAL(30, 2) AS missed_gross,
    coalesce(sum(net) FILTER (NOT taken), 0)::DECIMAL(30, 2) AS missed_net,
    missed_net::DOUBLE / 13 AS missed_net_per_month,
    coalesce(sum(adj_losses) FILTER (NOT taken), 0)::DECIMAL(30, 2) AS unreviewed_adj_losses,
    coalesce(sum(mail_sum) FILTER (NOT taken), 0)::DECIMAL(30, 2) AS missed_mail_sum,
    coalesce(sum(dispute_sum) FILTER (NOT taken), 0)::DECIMAL(30, 2) AS missed_dispute_sum,
    coalesce(sum(ora_sum) FILTER (NOT taken), 0)::DECIMAL(30, 2) AS missed_ora_sum
FROM judged
GROUP BY policy
