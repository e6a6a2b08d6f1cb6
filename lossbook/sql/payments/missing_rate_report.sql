-- uses: counted_payments, pair_rates
WITH gaps AS (
    SELECT
        modified_dt::DATE AS rate_date, currency,
        count(*) AS payments, count(DISTINCT ticket_id) AS tickets, sum(amount)::DECIMAL(30, 2) AS amount
    FROM counted_payments
    WHERE rate IS NULL OR rate = 0
    GROUP BY ALL
)
SELECT g.*, r.rate_day AS last_rate_date, round(g.amount * r.rate, 2)::DECIMAL(30, 2) AS estimated_usd
FROM gaps g
LEFT JOIN pair_rates r ON r.currency_from = g.currency AND r.currency_to = 'USD' AND r.rate > 0
    AND r.rate_day < g.rate_date
QUALIFY row_number() OVER (PARTITION BY g.rate_date, g.currency ORDER BY r.rate_day DESC) = 1
