-- The last version of each payment, with the sum, currency and rate of its direction.
SELECT
    *,
    coalesce(compensation_type = 'Money paid', false) AS paid,
    coalesce(compensation_type = 'Money received', false) AS received,
    CASE WHEN paid THEN paid_sum WHEN received THEN received_sum END AS amount,
    CASE WHEN paid THEN paid_currency WHEN received THEN received_currency END AS currency,
    CASE WHEN paid THEN paid_currency_rate WHEN received THEN received_currency_rate END AS own_rate,
    payment_type NOT IN ('Loyalty compensation - promo', 'Loyalty compensations - points') AS eligible
FROM payment_history
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY modified_dt DESC, row_version_id DESC) = 1
