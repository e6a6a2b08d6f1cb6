-- The period datasets once per outlier rule.
-- uses: review_outcomes, ranked_amounts
WITH limits AS (
    SELECT
        study, method,
        max(cap) FILTER (measure = 'gross') AS gross_cap,
        max(cap) FILTER (measure = 'mail_sum') AS mail_cap,
        max(cap) FILTER (measure = 'dispute_sum') AS dispute_cap
    FROM (SELECT *, unnest(['body', 'top_run']) AS method, unnest([body_limit, top_run_limit]) AS cap
    FROM ranked_amounts)
    GROUP BY ALL
)
SELECT
    o.* EXCLUDE (db_type) REPLACE (
        if(abs(o.net) > gross_cap, sign(o.net) * gross_cap, o.net)::DECIMAL(30, 2) AS net,
        if(o.gross > gross_cap, gross_cap, o.gross) AS gross,
        if(abs(o.mail_sum) > mail_cap, sign(o.mail_sum) * mail_cap, o.mail_sum)::DECIMAL(30, 2) AS mail_sum,
        if(abs(o.dispute_sum) > dispute_cap, sign(o.dispute_sum) * dispute_cap, o.dispute_sum)::DECIMAL(30, 2)
            AS dispute_sum),
    coalesce(o.gross > gross_cap OR abs(o.mail_sum) > mail_cap OR abs(o.dispute_sum) > dispute_cap, false) AS capped
FROM (SELECT *, unnest(['body', 'top_run']) AS method FROM review_outcomes) o
LEFT JOIN limits l ON l.study = o.study AND l.method = o.method
