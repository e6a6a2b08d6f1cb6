-- uses: research_base
SELECT
    *,
    adj_losses / tickets AS mean_adj_losses,
    adj_losses / nullif(sum(adj_losses) OVER (), 0) AS share,
    sum(adj_losses) OVER (ORDER BY lower_edge) / nullif(sum(adj_losses) OVER (), 0) AS cumulative_share
FROM (
    SELECT
        list_max(list_filter(range(0, 1001, 100) || [1500, 5000], lambda edge: edge <= losses))::INTEGER AS lower_edge,
        count(*) AS tickets,
        sum(adj_losses)::DECIMAL(30, 2) AS adj_losses
    FROM research_base
    WHERE losses > 0
    GROUP BY ALL)
