-- uses: correction_dataset
SELECT
    *,
    (gross_above - gross_below) / nullif(gross_above, 0) AS efficiency,
    (gross_above - lag(gross_above) OVER (PARTITION BY brand ORDER BY loss_limit DESC)) / 13 AS monthly_gain
FROM (
    SELECT
        brand,
        loss_limit,
        count(*) FILTER (losses >= loss_limit) AS reviewed,
        coalesce(sum(gross) FILTER (losses >= loss_limit), 0)::DECIMAL(30, 2) AS gross_above,
        coalesce(sum(gross) FILTER (losses < loss_limit), 0)::DECIMAL(30, 2) AS gross_below
    FROM (SELECT *, unnest([200, 500, 700]) AS loss_limit FROM correction_dataset WHERE losses > 0)
    GROUP BY ALL)
