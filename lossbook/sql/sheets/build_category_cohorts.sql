-- uses: sound_rows
WITH kept AS (
    SELECT *
    FROM sound_rows
    WHERE category = 'zero_losses' OR category IN ('main', 'closed') AND min_weekly_change_counter = 1
)
SELECT cohort, ticket_id, state_date, log, com, category
FROM (SELECT 'all' AS cohort, * FROM kept UNION ALL SELECT 'main', * FROM kept WHERE category = 'main')
QUALIFY row_number() OVER (PARTITION BY cohort, ticket_id ORDER BY unmarked, state_date, folder, file_name, row_no) = 1
