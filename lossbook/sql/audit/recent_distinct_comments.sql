WITH newest_per_text AS (
    SELECT *
    FROM ticket_comments
    WHERE is_active AND ticket_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id, body ORDER BY created_dt DESC, comment_id DESC) = 1
)
SELECT
    ticket_id,
    row_number() OVER (PARTITION BY ticket_id ORDER BY created_dt DESC, comment_id DESC)::INTEGER AS recency,
    comment_id,
    created_dt,
    body
FROM newest_per_text
QUALIFY recency <= 3
