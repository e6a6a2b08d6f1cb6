-- uses: window_outcomes
SELECT * EXCLUDE (weeks, dollar_rate, amount_sell, mail_count)
FROM window_outcomes
WHERE weeks = 3 AND study IN ('before', 'after')
