-- uses: ledger_tickets, dollar_rates
WITH end_of_day AS (
    SELECT *
    FROM dispute_history
    JOIN ledger_tickets USING (ticket_id)
    JOIN dollar_rates ON rate_day = modified_dt::DATE
    QUALIFY row_number() OVER (
        PARTITION BY generation, dispute_id, rate_day ORDER BY modified_dt DESC, row_version_id DESC) = 1
)
SELECT
    generation,
    dispute_id,
    rate_day AS valid_from,
    lead(rate_day, 1, DATE '2027-01-01') OVER (PARTITION BY generation, dispute_id ORDER BY rate_day) AS valid_to,
    ticket_id,
    is_active,
    if(status ILIKE '%pending%', 'Pending', status) AS status,
    if(dispute_sum_currency = 'USD', dispute_sum, round(
        decimal_division((dispute_sum * dispute_sum_rate::DECIMAL(20, 8))::DECIMAL(24, 10), dollar_rate, 16), 6)
    )::DECIMAL(30, 6) AS sum_usd,
    if(refunded_by = 'Guest', 'Partner', refunded_by) AS party_type,
    coalesce(lower(refunded_by_name), if(generation = 'new', lower(supplier_id), NULL), 'undefined') AS party_name
FROM end_of_day
