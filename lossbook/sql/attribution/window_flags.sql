-- The dispute flags that the reviewing user raised in each window.
-- uses: review_windows, dispute_flag_edges
SELECT w.study, w.weeks, e.*
FROM review_windows w
JOIN dispute_flag_edges e ON e.ticket_id = w.ticket_id AND e.modified_dt::DATE BETWEEN first_day AND last_day
WHERE e.modified_by_id = 7001
