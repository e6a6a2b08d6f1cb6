-- uses: finalize_period
WITH totals AS (
    SELECT
        v.study, variant,
        count(ticket_id) AS pool,
        count(*) FILTER (gross > 0) AS errors,
        count(*) FILTER (gross >= 500) AS large_errors,
        coalesce(sum(gross), 0)::DECIMAL(30, 2) AS gross_sum,
        coalesce(sum(net), 0)::DECIMAL(30, 2) AS net_sum,
        avg(gross) AS rvi
    FROM (VALUES ('before', 'all', 0), ('after', 'all', 0), ('before', 'without_top_10', 10),
        ('after', 'without_top_10', 10))
        v(study, variant, left_out)
    LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY study ORDER BY gross DESC, ticket_id) AS place FROM finalize_period
    ) f ON f.study = v.study AND place > left_out
    GROUP BY ALL
)
SELECT t.*, if(t.study = 'after', t.rvi / nullif(b.rvi, 0) - 1, NULL) AS rvi_growth
FROM totals t
JOIN totals b ON b.variant = t.variant AND b.study = 'before'
