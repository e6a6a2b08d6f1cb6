-- Each listed ticket once per window length in weeks, where -1 stands for all time.
-- uses: dollar_rates
SELECT
    c.*,
    if(weeks < 0, DATE '0001-01-01', date_trunc('week', state_date)::DATE) AS first_day,
    if(weeks < 0, DATE '9999-12-31', first_day + 7 * weeks + 6) AS last_day,
    dollar_rate
FROM (SELECT *, unnest([-1, 1, 2, 3, 5]) AS weeks FROM review_cohort) c
LEFT JOIN dollar_rates ON rate_day = state_date
