-- Hands the lowest id from ticket to linked ticket until nothing changes.
WITH RECURSIVE known_mail AS (
    SELECT DISTINCT mail_id, ticket_id FROM ticket_mail SEMI JOIN tickets USING (ticket_id)
),
links AS (
    SELECT a.ticket_id AS here, b.ticket_id AS there FROM tickets a JOIN tickets b USING (order_item_id)
    UNION
    SELECT a.ticket_id, b.ticket_id FROM known_mail a JOIN known_mail b USING (mail_id)
),
lowest(ticket_id, case_id) USING KEY (ticket_id) AS (
    SELECT ticket_id, ticket_id FROM tickets
    UNION ALL
    SELECT there, min(changed.case_id)
    FROM lowest changed
    JOIN links ON here = changed.ticket_id
    JOIN recurring.lowest held ON held.ticket_id = there
    WHERE changed.case_id < held.case_id
    GROUP BY there
)
SELECT
    ticket_id,
    case_id,
    count(*) OVER (PARTITION BY case_id) AS case_size,
    (sum(coalesce(losses_sum, 0)) OVER (PARTITION BY case_id))::DECIMAL(30, 2) AS case_losses
FROM tickets
JOIN lowest USING (ticket_id)
