-- The figures of the monthly alert summary, without the wording of the rules.
-- uses: audit_extract
SELECT
    date_trunc('month', resolve_date)::DATE AS report_month,
    check_code,
    count(*) AS tickets,
    count(*) FILTER (losses > -50 AND losses < 500) AS added_to_review,
    sum(losses)::DECIMAL(30, 2) AS losses
FROM audit_extract
WHERE check_code IS NOT NULL
GROUP BY ALL
