-- uses: window_outcomes
SELECT
    study, weeks,
    count(*) AS pool,
    sum(is_error)::BIGINT AS errors,
    sum(is_mail)::BIGINT AS mails,
    sum(is_dispute)::BIGINT AS disputes,
    sum(gross)::DECIMAL(30, 2) AS gross_sum,
    sum(net)::DECIMAL(30, 2) AS net_sum
FROM window_outcomes
WHERE weeks IN (1, 3, 5) AND study IN ('before', 'after')
GROUP BY ALL
