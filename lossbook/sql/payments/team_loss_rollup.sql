-- uses: ticket_money, ticket_owner_team
SELECT
    CASE
        WHEN owner IS NOT NULL THEN 'owner'
        WHEN team_name IS NOT NULL THEN 'team'
        WHEN report_month IS NOT NULL THEN 'month'
        ELSE 'total'
    END AS grain,
    report_month, team_name, owner,
    count(*) AS tickets,
    count(*) FILTER (losses >= 500 OR losses <= -50) AS beyond_threshold,
    sum(payout)::DECIMAL(30, 2) AS payout,
    sum(refund)::DECIMAL(30, 2) AS refund,
    sum(losses)::DECIMAL(30, 2) AS losses
FROM (
    SELECT
        m.*,
        date_trunc('month', resolve_date)::DATE AS report_month,
        coalesce(o.team_name, 'unknown') AS team_name,
        coalesce(o.owner, 'unknown') AS owner
    FROM ticket_money m
    JOIN ticket_owner_team o USING (ticket_id))
GROUP BY ROLLUP (report_month, team_name, owner)
HAVING count(*) > 0
