-- The period dataset's measures for every listed ticket and window length.
-- uses: review_windows, window_corrections, last_payment_edits, window_flags
WITH last_dispute_edits AS (
    SELECT w.study, w.weeks, d.*
    FROM review_windows w
    JOIN dispute_history d ON d.ticket_id = w.ticket_id AND d.modified_dt::DATE BETWEEN first_day AND last_day
    WHERE d.generation = 'new' AND d.modified_by_id = 7001
    QUALIFY row_number() OVER (
        PARTITION BY w.study, w.weeks, d.ticket_id, d.dispute_id ORDER BY d.modified_dt DESC, d.row_version_id DESC) = 1
),
moved AS (
    SELECT study, weeks, ticket_id, sum(amount)::DECIMAL(24, 10) AS moved_base
    FROM (
        SELECT study, weeks, ticket_id, paid_delta + received_delta AS amount FROM window_corrections
        UNION ALL
        SELECT study, weeks, ticket_id, -coalesce(dispute_sum, 0) * coalesce(dispute_sum_rate, 1)::DECIMAL(20, 8)
        FROM last_dispute_edits
        WHERE is_active AND status = 'Refunded')
    GROUP BY ALL
),
mailed AS (
    SELECT w.study, w.weeks, w.ticket_id, count(DISTINCT m.mail_id) AS mails
    FROM review_windows w
    JOIN ticket_mail m ON m.ticket_id = w.ticket_id AND m.created_dt::DATE BETWEEN first_day AND last_day
    WHERE m.created_by_id = 7001 AND regexp_matches(lower(m.subject), 'reconciliation|сверка')
    GROUP BY ALL
),
flagged AS (
    SELECT study, weeks, ticket_id, sum(paid_value)::DECIMAL(24, 10) AS flagged_base
    FROM last_payment_edits
    SEMI JOIN window_flags USING (study, weeks, ticket_id, payment_id)
    WHERE is_active AND is_dispute
    GROUP BY ALL
),
prices AS (
    SELECT ticket_id, amount_sell_usd::DECIMAL(30, 2) AS amount_sell
    FROM tickets JOIN bookings ON item_id = order_item_id
)
SELECT
    study, db_type, ticket_id, state_date, log, com,
    if(regexp_matches(log, '[^ ]'), 1, 0) AS is_checked,
    coalesce(round(decimal_division(moved_base, dollar_rate, 16), 2), 0)::DECIMAL(30, 2) AS net,
    abs(net) AS gross,
    if(gross > 0, 1, 0) AS is_error,
    if(mails > 0, 1, 0) AS is_mail,
    if(mails > 0, amount_sell, NULL) AS mail_sum,
    if(flagged_base IS NULL, 0, 1) AS is_dispute,
    round(decimal_division(flagged_base, dollar_rate, 16), 2)::DECIMAL(30, 2) AS dispute_sum,
    weeks, dollar_rate, amount_sell, coalesce(mails, 0)::INTEGER AS mail_count
FROM review_windows
LEFT JOIN moved USING (study, weeks, ticket_id)
LEFT JOIN mailed USING (study, weeks, ticket_id)
LEFT JOIN flagged USING (study, weeks, ticket_id)
LEFT JOIN prices USING (ticket_id)
