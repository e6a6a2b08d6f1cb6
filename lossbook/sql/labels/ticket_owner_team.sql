SELECT t.ticket_id, h.system_name AS owner, h.team_name, h.started_at
FROM tickets t
LEFT JOIN team_history h ON h.user_id = t.owner_id AND h.started_at <= t.created_dt
QUALIFY row_number() OVER (PARTITION BY t.ticket_id ORDER BY h.started_at DESC) = 1
