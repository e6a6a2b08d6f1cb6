-- The tickets that the ledger follows.
SELECT ticket_id, created_dt
FROM tickets
WHERE is_active AND category IN ('Warning', 'Incident', 'Complaint')
    AND created_dt::DATE BETWEEN DATE '2023-01-01' AND DATE '2026-12-31'
