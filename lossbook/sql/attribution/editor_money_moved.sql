-- uses: payment_versions
WITH moves AS (
    SELECT
        *,
        row_number() OVER in_order = 1 AS is_first,
        worth - lag(worth, 1, 0) OVER in_order AS step
    FROM (SELECT *, if(is_active IS FALSE, 0, paid_value - received_value) AS worth FROM payment_versions)
    WINDOW in_order AS (PARTITION BY payment_id ORDER BY modified_dt, row_version_id)
)
SELECT
    modified_by_id,
    date_trunc('month', modified_dt)::DATE AS report_month,
    count(*) AS edits,
    count(*) FILTER (is_first) AS created,
    count(*) FILTER (NOT is_first AND step <> 0) AS corrections,
    round(sum(step), 2)::DECIMAL(30, 2) AS net_base,
    round(sum(abs(step)), 2)::DECIMAL(30, 2) AS gross_base
FROM moves
GROUP BY ALL
