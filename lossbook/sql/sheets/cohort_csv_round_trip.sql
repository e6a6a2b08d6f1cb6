SELECT ticket_id, study, state_date, db_type, nullif(log, '') AS log, nullif(com, '') AS com
FROM review_cohort
