-- uses: sheet_rows, ingest_extracts
WITH dated AS (
    SELECT
        *,
        try_cast(regexp_extract(file_name[1:10], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS period_start,
        try_cast(regexp_extract(file_name[12:21], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) AS period_end
    FROM ingest_extracts
    JOIN sheet_rows USING (folder, file_name, row_no)
    WHERE category <> 'marks'
)
SELECT
    folder, file_name, period_start, period_end,
    count(*) AS row_count,
    count(*) FILTER (state_date < period_start) AS early_rows,
    count(*) FILTER (state_date > period_end) AS late_rows,
    count(*) FILTER (state_date IS NULL) AS undated_rows,
    if(category = 'zero_losses', count(*) FILTER (regexp_full_match(losses_text, '0(\.0+)?') IS NOT TRUE), NULL)
        AS nonzero_rows,
    early_rows + late_rows + undated_rows + coalesce(nonzero_rows, 0) = 0 AS passed
FROM dated
GROUP BY folder, file_name, category, period_start, period_end
