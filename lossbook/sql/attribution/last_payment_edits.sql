-- The reviewing user's last version of each payment in each window.
-- uses: review_windows, payment_versions
SELECT w.study, w.weeks, v.*
FROM review_windows w
JOIN payment_versions v ON v.ticket_id = w.ticket_id AND v.modified_dt::DATE BETWEEN first_day AND last_day
WHERE v.modified_by_id = 7001
QUALIFY row_number() OVER (
    PARTITION BY w.study, w.weeks, v.ticket_id, v.payment_id ORDER BY v.modified_dt DESC, v.row_version_id DESC) = 1
