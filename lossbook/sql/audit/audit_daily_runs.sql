-- uses: audit_extract
SELECT
    run_date,
    db_type,
    run_date - if(isodow(run_date) = 1, 3, 1) AS period_start,
    run_date - 1 AS period_end,
    count(*) AS tickets,
    count(check_code) AS alerts,
    count(*) FILTER (check_code IS NOT NULL OR losses >= 500 OR losses <= -50) AS to_review,
    sum(losses)::DECIMAL(30, 2) AS losses
FROM (
    SELECT *, resolve_date + CASE isodow(resolve_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END AS run_date
    FROM audit_extract)
GROUP BY run_date, db_type
