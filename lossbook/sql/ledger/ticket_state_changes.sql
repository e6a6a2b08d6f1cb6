WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY ticket_id ORDER BY modified_dt, row_version_id) AS place,
        row_number() OVER (
            PARTITION BY ticket_id, compensation_sum, losses_sum, provider_refund_sum, is_active, source
            ORDER BY modified_dt, row_version_id) AS place_in_state
    FROM (SELECT DISTINCT * FROM ticket_history)
),
series AS (
    SELECT
        ticket_id, compensation_sum, losses_sum, provider_refund_sum, is_active, source,
        place - place_in_state AS island,
        min(place) AS first_place,
        min(modified_dt) AS valid_from,
        count(*) AS versions,
        min(place_in_state) > 1 AS seen_before
    FROM numbered
    GROUP BY ALL
)
SELECT
    ticket_id,
    row_number() OVER in_order AS state_no,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to,
    versions, compensation_sum, losses_sum, provider_refund_sum, is_active, source, seen_before
FROM series
WINDOW in_order AS (PARTITION BY ticket_id ORDER BY first_place)
