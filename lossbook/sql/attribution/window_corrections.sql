-- Each last edit against its baseline, for every window length.
-- uses: last_payment_edits, payment_versions
SELECT
    e.weeks, e.study, e.ticket_id, e.payment_id,
    e.modified_dt AS edited_at,
    b.modified_dt AS baseline_at,
    if(e.is_active IS FALSE, 0, e.paid_value) - coalesce(b.paid_value, 0) AS paid_delta,
    coalesce(b.received_value, 0) - if(e.is_active IS FALSE, 0, e.received_value) AS received_delta
FROM last_payment_edits e
LEFT JOIN (FROM payment_versions WHERE modified_by_id <> 7001) b
    ON b.ticket_id = e.ticket_id AND b.payment_id = e.payment_id AND b.modified_dt < e.modified_dt
QUALIFY row_number() OVER (
    PARTITION BY e.study, e.weeks, e.ticket_id, e.payment_id ORDER BY b.modified_dt DESC, b.row_version_id DESC) = 1
