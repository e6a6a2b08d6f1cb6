-- uses: recent_distinct_comments
WITH current_disputes AS (
    SELECT *
    FROM dispute_history
    WHERE generation = 'new'
    QUALIFY row_number() OVER (PARTITION BY dispute_id ORDER BY modified_dt DESC, row_version_id DESC) = 1
),
commented_reports AS (
    SELECT
        r.ticket_id,
        r.order_item_id,
        bool_or(regexp_matches(
            lower(coalesce(c.body, '')),
            'no dispute|not dispute|unable to dispute|no chargeback|без диспут|нельзя оспор')) AS noted
    FROM tickets r
    JOIN recent_distinct_comments c ON c.ticket_id = r.ticket_id
    WHERE r.category = 'Bug report' AND r.status <> 'Terminated'
    GROUP BY ALL
)
SELECT
    t.ticket_id,
    EXISTS (
        FROM ticket_mail m
        WHERE m.ticket_id = t.ticket_id
            AND (m.to_emails ILIKE '%recon@example.com%' OR m.to_emails ILIKE '%recon@example.org%')) AS has_mail,
    EXISTS (FROM current_disputes d WHERE d.ticket_id = t.ticket_id AND d.is_active) AS has_dispute,
    coalesce((
        SELECT bool_and(r.noted)
        FROM commented_reports r
        WHERE r.order_item_id = t.order_item_id AND r.ticket_id <> t.ticket_id), false) AS no_dispute_note
FROM tickets t
