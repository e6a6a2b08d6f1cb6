-- Each study's positive amounts per measure, fully sorted, with their gaps and the limits of both outlier rules.
-- uses: review_outcomes
WITH ranked AS (
    SELECT *, row_number() OVER downward AS place, lead(amount) OVER downward AS next_amount
    FROM (
        SELECT
            study, ticket_id,
            unnest(['gross', 'mail_sum', 'dispute_sum']) AS measure,
            unnest([gross, mail_sum, dispute_sum]) AS amount
        FROM review_outcomes)
    WHERE amount > 0
    WINDOW downward AS (PARTITION BY study, measure ORDER BY amount DESC, ticket_id)
),
grouped AS (
    SELECT
        *,
        coalesce(amount >= 2 * next_amount, false) AS gap_below,
        (1 + count(*) FILTER (gap_below) OVER (
            PARTITION BY study, measure ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::INTEGER
            AS group_no
    FROM ranked
)
SELECT
    *,
    first_value(if(group_no = 1, NULL, amount))
        OVER (PARTITION BY study, measure ORDER BY group_size DESC, group_no DESC, place) AS body_limit,
    first_value(if(place = 1, NULL, amount)) OVER (PARTITION BY study, measure ORDER BY gap_below, place)
        AS top_run_limit
FROM (SELECT *, count(*) OVER (PARTITION BY study, measure, group_no) AS group_size FROM grouped)
