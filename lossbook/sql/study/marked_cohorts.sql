-- uses: cohorts_with_marks, build_cohort
SELECT ticket_id, 'after' AS study, state_date, db_type, log, com FROM build_cohort
UNION ALL
SELECT ticket_id, if(cohort = 'all', 'before', 'before_main'), state_date, NULL, log, com FROM cohorts_with_marks
