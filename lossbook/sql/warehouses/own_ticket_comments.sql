FROM main.ticket_comments SEMI JOIN tickets USING (ticket_id)
