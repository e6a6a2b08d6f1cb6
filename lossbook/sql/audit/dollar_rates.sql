-- Base currency per USD on each day that has a usable rate.
SELECT actual_date AS rate_day, avg_rate AS dollar_rate
FROM fx_rates
WHERE currency_from = 'USD' AND currency_to = 'RUB' AND avg_rate <> 0
