SELECT 'ru' AS db_type
