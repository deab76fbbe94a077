SELECT 'holding_staging' AS table_name, row_id, 'P' AS row_status FROM holding_staging WHERE row_status = 'I'
UNION ALL
SELECT 'session_staging' AS table_name, row_id, 'P' AS row_status FROM session_staging WHERE row_status = 'I'
