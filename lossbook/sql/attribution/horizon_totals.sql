-- uses: reconcile_corrections
WITH totals AS (
    SELECT
        horizon,
        count(*) AS tickets,
        count(*) FILTER (touched) AS touched_tickets,
        coalesce(sum(payments_gross), 0)::DECIMAL(30, 2) AS payments_gross,
        coalesce(sum(losses_gross), 0)::DECIMAL(30, 2) AS losses_gross
    FROM reconcile_corrections
    GROUP BY horizon
)
SELECT
    *,
    (payments_gross - losses_gross)::DECIMAL(30, 2) AS gap,
    (payments_gross - (SELECT payments_gross FROM totals WHERE horizon = '1w'))::DECIMAL(30, 2) AS after_first_week
FROM totals
