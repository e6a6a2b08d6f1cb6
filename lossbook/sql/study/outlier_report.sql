-- uses: ranked_amounts
SELECT
    study, measure, place, ticket_id, amount,
    amount / next_amount AS ratio,
    group_no,
    body_limit AS cap_limit,
    count(*) OVER series AS events,
    count(*) FILTER (amount > body_limit) OVER series AS outliers,
    (sum(amount) OVER series)::DECIMAL(30, 2) AS sum_before,
    (sum(if(amount > body_limit, body_limit, amount)) OVER series)::DECIMAL(30, 2) AS sum_after,
    sum_before / events AS mean_before,
    sum_after / events AS mean_after
FROM ranked_amounts
WINDOW series AS (PARTITION BY study, measure)
QUALIFY place <= greatest(outliers, 1) + 5
