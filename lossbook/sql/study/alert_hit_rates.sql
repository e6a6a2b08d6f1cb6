-- uses: audit_extract, review_outcomes
SELECT *, errors / tickets AS hit_rate, gross / nullif(sum(gross) OVER (), 0) AS gross_share
FROM (
    SELECT
        coalesce(check_code, 'none') AS alert,
        losses >= 500 OR losses <= -50 AS beyond_threshold,
        count(*) AS tickets,
        sum(is_checked)::BIGINT AS checked,
        sum(is_error)::BIGINT AS errors,
        sum(gross)::DECIMAL(30, 2) AS gross
    FROM audit_extract
    JOIN review_outcomes USING (ticket_id)
    WHERE study = 'after'
    GROUP BY ALL)
