-- The weekly workflow's tickets as study 'before' and the daily workflow's as study 'after'.
-- uses: build_category_cohorts, build_cohort
SELECT ticket_id, 'before' AS study, state_date, 'all' AS db_type, log, com
FROM build_category_cohorts WHERE cohort = 'all'
UNION ALL
SELECT ticket_id, 'after', state_date, db_type, log, com FROM build_cohort
