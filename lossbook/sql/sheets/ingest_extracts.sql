-- uses: sheet_rows
SELECT
    folder, file_name, row_no,
    if(regexp_full_match(id_text, '[0-9]{1,18}(\.0)?'), split_part(id_text, '.', 1), NULL)::BIGINT AS ticket_id,
    if(regexp_matches(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date_text[:4] <> '0000',
        try_cast(date_text[:10] AS DATE), NULL) AS state_date,
    coalesce(nullif(regexp_extract(link_text, '(?i)^=HYPERLINK\([ \t\r\n]*"([^"]+)"', 1), ''), nullif(link_text, ''))
        AS ticket_link,
    nullif(regexp_extract(ticket_link, '^https://(ru|global)\.example\.com/', 1), '') AS db_type,
    log, com,
    nullif(lower(recheck_text), '') AS dop_check,
    if(regexp_full_match(counter_text, '[0-9]{1,18}(\.0)?'), split_part(counter_text, '.', 1), NULL)::BIGINT
        AS min_weekly_change_counter
FROM sheet_rows
