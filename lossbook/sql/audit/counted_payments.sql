-- The payments that make up a ticket's payout and refund, each in USD cents.
-- uses: current_payments, pair_rates
SELECT p.*, r.rate, coalesce(round(p.amount * r.rate, 2), 0) AS usd
FROM current_payments p
LEFT JOIN pair_rates r ON r.rate_day = p.modified_dt::DATE AND r.currency_from = p.currency AND r.currency_to = 'USD'
WHERE p.eligible AND p.amount > 0
