FROM main.dispute_history SEMI JOIN tickets USING (ticket_id)
