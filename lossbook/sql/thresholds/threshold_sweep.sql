-- uses: bucketed_tickets
SELECT DISTINCT
    losses AS threshold,
    count(*) OVER taken AS reviewed,
    count(*) FILTER (gross > 0) OVER taken AS errors_caught,
    (sum(gross) OVER taken)::DECIMAL(30, 2) AS gross_caught,
    reviewed / count(*) OVER () AS reviewed_share,
    gross_caught / nullif(sum(gross) OVER (), 0) AS gross_share
FROM bucketed_tickets
WINDOW taken AS (ORDER BY losses > -50, losses DESC)
QUALIFY losses > 0
