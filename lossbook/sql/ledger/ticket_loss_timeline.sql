-- uses: ledger_tickets, dollar_rates, booking_parties
WITH first_seen AS (
    SELECT *
    FROM ticket_history
    JOIN ledger_tickets USING (ticket_id)
    QUALIFY row_number() OVER (
        PARTITION BY ticket_id, compensation_sum, losses_sum, provider_refund_sum, is_active, source
        ORDER BY modified_dt, row_version_id) = 1
),
end_of_day AS (
    SELECT
        *,
        modified_dt::DATE AS valid_from,
        coalesce(compensation_sum * compensation_rate::DECIMAL(20, 8), 0)::DECIMAL(24, 10) AS payout_base,
        coalesce(losses_sum * round(coalesce(losses_rate, 1), 2)::DECIMAL(20, 2), 0)::DECIMAL(24, 10) AS losses_base,
        coalesce(provider_refund_sum * provider_refund_rate::DECIMAL(20, 8), 0)::DECIMAL(24, 10) AS saved_base
    FROM first_seen
    QUALIFY row_number() OVER (PARTITION BY ticket_id, valid_from ORDER BY modified_dt DESC, row_version_id DESC) = 1
)
SELECT
    ticket_id,
    valid_from,
    lead(valid_from, 1, DATE '2027-01-01') OVER (PARTITION BY ticket_id ORDER BY valid_from) AS valid_to,
    source,
    is_active,
    compensation_date,
    round(decimal_division(payout_base, dollar_rate, 16), 2)::DECIMAL(30, 2) AS payout,
    round(decimal_division(losses_base, dollar_rate, 16), 2)::DECIMAL(30, 2) AS losses,
    round(decimal_division(saved_base, dollar_rate, 16), 2)::DECIMAL(30, 2) AS saved,
    if(departure_date IS NULL, NULL, greatest(departure_date, coalesce(compensation_date, departure_date))) AS anchor,
    CASE WHEN source IN ('TPP', 'Hotel service') THEN supplier WHEN source = 'Metasearch' THEN site END AS party
FROM end_of_day
JOIN (bookings JOIN booking_parties USING (item_id)) ON item_id = order_item_id
JOIN dollar_rates ON rate_day = coalesce(compensation_date, created_dt::DATE)
