-- The comparison, with the cohorts from the review sheets standing in for the table `review_cohort`.
-- uses: sheet_cohorts as review_cohort, compare_periods
SELECT * FROM compare_periods
