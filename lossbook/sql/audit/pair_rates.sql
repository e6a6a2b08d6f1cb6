-- The published rates, in a type wide enough for exact products.
SELECT actual_date AS rate_day, currency_from, currency_to, avg_rate::DECIMAL(20, 8) AS rate
FROM fx_rates
