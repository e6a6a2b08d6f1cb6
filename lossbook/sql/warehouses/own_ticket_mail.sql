FROM main.ticket_mail SEMI JOIN tickets USING (ticket_id)
