FROM main.payment_history SEMI JOIN tickets USING (ticket_id)
