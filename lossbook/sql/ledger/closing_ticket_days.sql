-- Every active ticket on every day of the closing ledger.
-- uses: ledger_days, ledger_tickets, dollar_rates, booking_parties
WITH first_seen AS (
    SELECT *, version_created_at::DATE AS valid_from
    FROM ticket_history
    JOIN ledger_tickets USING (ticket_id)
    WHERE created_dt >= DATE '2024-12-01' AND version_created_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id, compensation_sum, losses_sum, provider_refund_sum, is_active, source
        ORDER BY version_created_at, row_version_id) = 1
),
end_of_day AS (
    SELECT
        *,
        coalesce(compensation_sum * compensation_rate::DECIMAL(20, 8), 0)::DECIMAL(24, 10) AS payout_base,
        coalesce(losses_sum * round(coalesce(losses_rate, 1), 2)::DECIMAL(20, 2), 0)::DECIMAL(24, 10) AS losses_base,
        coalesce(provider_refund_sum * provider_refund_rate::DECIMAL(20, 8), 0)::DECIMAL(24, 10) AS saved_base
    FROM first_seen
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id, valid_from ORDER BY version_created_at DESC, row_version_id DESC) = 1
),
spans AS (
    SELECT
        ticket_id, source, is_active, compensation_date, valid_from,
        lead(valid_from, 1, DATE '2027-01-01') OVER (PARTITION BY ticket_id ORDER BY valid_from) AS valid_to,
        round(decimal_division(payout_base, dollar_rate, 16), 6)::DECIMAL(24, 6) AS payout,
        round(decimal_division(losses_base, dollar_rate, 16), 6)::DECIMAL(24, 6) AS losses,
        round(decimal_division(saved_base, dollar_rate, 16), 6)::DECIMAL(24, 6) AS saved,
        if(departure_date IS NULL, NULL, greatest(departure_date, coalesce(compensation_date, departure_date)))
            AS anchor,
        CASE source WHEN 'TPP' THEN supplier WHEN 'Metasearch' THEN site END AS party
    FROM end_of_day
    JOIN (bookings JOIN booking_parties USING (item_id)) ON item_id = order_item_id
    JOIN dollar_rates ON rate_day = coalesce(compensation_date, created_dt::DATE)
)
SELECT *
FROM ledger_days
JOIN spans ON valid_from <= state_date AND state_date < valid_to
WHERE is_active AND state_date >= DATE '2024-12-01'
