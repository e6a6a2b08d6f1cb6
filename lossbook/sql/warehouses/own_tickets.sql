FROM main.tickets SEMI JOIN warehouse USING (db_type)
