-- Every active dispute on every day of the closing ledger, which dates versions by when they were stored.
-- uses: ledger_days, ledger_tickets, dollar_rates
WITH end_of_day AS (
    SELECT *
    FROM dispute_history
    JOIN ledger_tickets USING (ticket_id)
    JOIN dollar_rates ON rate_day = version_created_at::DATE
    WHERE created_dt >= DATE '2024-12-01'
    QUALIFY row_number() OVER (
        PARTITION BY generation, dispute_id, rate_day ORDER BY version_created_at DESC, row_version_id DESC) = 1
),
spans AS (
    SELECT
        ticket_id,
        is_active,
        rate_day AS valid_from,
        lead(rate_day, 1, DATE '2027-01-01') OVER (PARTITION BY generation, dispute_id ORDER BY rate_day) AS valid_to,
        if(status ILIKE '%pending%', 'Pending', status) AS status,
        if(dispute_sum_currency = 'USD', dispute_sum, round(
            decimal_division((dispute_sum * dispute_sum_rate::DECIMAL(20, 8))::DECIMAL(24, 10), dollar_rate, 16), 6)
        )::DECIMAL(30, 6) AS sum_usd,
        if(refunded_by = 'Guest', 'Partner', refunded_by) AS party_type,
        coalesce(lower(refunded_by_name), if(generation = 'new', lower(supplier_id), NULL), 'undefined') AS party_name
    FROM end_of_day
)
SELECT *
FROM ledger_days
JOIN spans ON valid_from <= state_date AND state_date < valid_to
WHERE is_active AND state_date >= DATE '2024-12-01'
