-- Each eligible payment version once, with its values in the base currency.
SELECT DISTINCT
    *,
    coalesce(paid_sum, 0) * coalesce(paid_currency_rate, 1)::DECIMAL(20, 8) AS paid_value,
    coalesce(received_sum, 0) * coalesce(received_currency_rate, 1)::DECIMAL(20, 8) AS received_value
FROM payment_history
WHERE payment_type NOT IN ('Loyalty compensation - promo', 'Loyalty compensations - points')
