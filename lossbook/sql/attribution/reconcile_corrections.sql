-- uses: review_windows, window_corrections
WITH horizons AS (
    SELECT * FROM review_windows WHERE study = 'research' AND weeks IN (-1, 1, 2)
),
versions AS (
    SELECT
        weeks, h.*,
        count(*) FILTER (modified_by_id IS DISTINCT FROM 7001)
            OVER (PARTITION BY h.ticket_id, weeks ORDER BY modified_dt, row_version_id) AS interruptions
    FROM horizons w
    JOIN ticket_history h ON h.ticket_id = w.ticket_id AND h.modified_dt::DATE BETWEEN first_day AND last_day
),
last_runs AS (
    SELECT
        ticket_id, weeks,
        min(modified_dt) AS started_at,
        last(losses_sum ORDER BY modified_dt, row_version_id) AS losses_after
    FROM versions
    WHERE modified_by_id = 7001
    GROUP BY ticket_id, weeks, interruptions
    QUALIFY row_number() OVER (PARTITION BY ticket_id, weeks ORDER BY interruptions DESC) = 1
),
from_field AS (
    SELECT r.ticket_id, r.weeks, (losses_after - coalesce(b.losses_sum, 0))::DECIMAL(24, 10) AS field_base
    FROM last_runs r
    LEFT JOIN (FROM versions WHERE modified_by_id <> 7001) b
        ON b.ticket_id = r.ticket_id AND b.weeks = r.weeks AND b.modified_dt < started_at
    QUALIFY row_number() OVER (PARTITION BY r.ticket_id, r.weeks ORDER BY b.modified_dt DESC, b.row_version_id DESC) = 1
),
from_payments AS (
    SELECT study, weeks, ticket_id, sum(paid_delta)::DECIMAL(24, 10) AS paid, sum(received_delta)::DECIMAL(24, 10)
        AS received
    FROM window_corrections
    GROUP BY ALL
)
SELECT
    ticket_id,
    if(weeks < 0, 'all', weeks || 'w') AS horizon,
    state_date,
    paid IS NOT NULL AS touched,
    round(decimal_division(paid, dollar_rate, 16), 2)::DECIMAL(30, 2) AS paid_delta,
    round(decimal_division(received, dollar_rate, 16), 2)::DECIMAL(30, 2) AS received_delta,
    coalesce(abs(round(decimal_division((paid + received)::DECIMAL(24, 10), dollar_rate, 16), 2)), 0)::DECIMAL(30, 2)
        AS payments_gross,
    round(decimal_division(field_base, dollar_rate, 16), 2)::DECIMAL(30, 2) AS losses_delta,
    abs(losses_delta) AS losses_gross
FROM horizons
LEFT JOIN from_payments USING (study, weeks, ticket_id)
LEFT JOIN from_field USING (weeks, ticket_id)
