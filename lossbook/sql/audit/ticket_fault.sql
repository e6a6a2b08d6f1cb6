SELECT
    t.ticket_id,
    max(if(s.source = 'TPP', 'TPP', 'OWN')) FILTER (s.category = 'Bug report') AS bug_verdict,
    max(CASE
            WHEN s.outcome IN ('No mismatch on our side', 'No API mismatch on our side') THEN 'TPP'
            WHEN s.outcome IS DISTINCT FROM 'No mismatch' THEN 'OWN'
        END) FILTER (s.category = 'Mismatch report' AND s.source = 'Content') AS mismatch_verdict,
    CASE
        WHEN t.source IN ('TPP', 'Hotel service', 'Metasearch') THEN t.source
        WHEN t.source IS NULL THEN 'Empty'
        WHEN bug_verdict = 'TPP' OR mismatch_verdict = 'TPP' THEN 'TPP'
        ELSE 'OWN'
    END AS fault
FROM tickets t
LEFT JOIN tickets s ON s.order_item_id = t.order_item_id AND s.ticket_id <> t.ticket_id AND s.status <> 'Terminated'
GROUP BY t.ticket_id, t.source
