-- uses: current_payments, pair_rates, dollar_rates
SELECT
    payment_id, ticket_id, modified_dt::DATE AS rate_date, currency, amount,
    round(amount * r.rate, 2)::DECIMAL(30, 2) AS usd_by_pair,
    round(decimal_division((amount * own_rate::DECIMAL(20, 8))::DECIMAL(24, 10), dollar_rate, 16), 2)::DECIMAL(30, 2)
        AS usd_via_base,
    (usd_by_pair - usd_via_base)::DECIMAL(30, 2) AS gap,
    r.rate IS NULL AS rate_missing
FROM current_payments
LEFT JOIN pair_rates r ON r.rate_day = modified_dt::DATE AND r.currency_from = currency AND r.currency_to = 'USD'
LEFT JOIN dollar_rates d ON d.rate_day = modified_dt::DATE
WHERE paid OR received
