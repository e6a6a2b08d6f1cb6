-- uses: marked_cohorts as review_cohort, outcomes_of_every_study as review_outcomes, finalize_period
SELECT study, ticket_id, f.state_date, db_type, f.* EXCLUDE (study, ticket_id, state_date)
FROM finalize_period f
JOIN review_cohort USING (study, ticket_id)
