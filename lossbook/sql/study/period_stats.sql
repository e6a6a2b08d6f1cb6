-- uses: finalize_period
SELECT
    study,
    count(ticket_id) AS pool,
    coalesce(sum(is_checked), 0)::BIGINT AS checked,
    coalesce(sum(is_error), 0)::BIGINT AS errors,
    coalesce(sum(gross), 0)::DECIMAL(30, 2) AS gross_sum,
    avg(gross) FILTER (is_error = 1) AS gross_avg,
    coalesce(sum(net), 0)::DECIMAL(30, 2) AS net_sum,
    avg(net) FILTER (is_error = 1) AS net_avg,
    avg(gross) AS rvi,
    coalesce(sum(is_mail), 0)::BIGINT AS mails,
    coalesce(sum(f.mail_sum), 0)::DECIMAL(30, 2) AS mail_sum,
    avg(f.mail_sum) AS mail_avg,
    coalesce(sum(is_dispute), 0)::BIGINT AS disputes,
    coalesce(sum(f.dispute_sum), 0)::DECIMAL(30, 2) AS dispute_sum,
    avg(f.dispute_sum) AS dispute_avg
FROM (VALUES ('before'), ('after')) studies(study)
LEFT JOIN finalize_period f USING (study)
GROUP BY study
