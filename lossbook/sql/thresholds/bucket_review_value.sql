-- uses: bucketed_tickets
SELECT
    bucket,
    lower_edge,
    count(*) AS tickets,
    count(*) FILTER (gross > 0) AS errors,
    errors / tickets AS error_rate,
    median(gross::DOUBLE) FILTER (gross > 0) AS median_impact,
    avg(gross) FILTER (gross > 0) AS mean_impact,
    coalesce(error_rate * median_impact, 0) AS rvi_median,
    coalesce(error_rate * mean_impact, 0) AS rvi_mean
FROM bucketed_tickets
GROUP BY bucket, lower_edge
