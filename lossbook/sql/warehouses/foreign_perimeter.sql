SELECT 'global' AS db_type
