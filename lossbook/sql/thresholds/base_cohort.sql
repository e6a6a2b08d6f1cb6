-- uses: research_base
SELECT ticket_id, 'research' AS study, report_dt AS state_date, '' AS db_type, '' AS log, '' AS com FROM research_base
