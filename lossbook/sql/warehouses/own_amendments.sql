FROM main.amendments SEMI JOIN tickets USING (ticket_id)
