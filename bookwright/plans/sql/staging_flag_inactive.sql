SELECT 'holding_staging' AS table_name, row_id, 'E' AS row_status,
       TIMESTAMP '2026-07-01 07:00:00' AS modified_at, 'svc_loader' AS modified_by
FROM holding_staging WHERE row_status IS NULL AND NOT active
UNION ALL
SELECT 'session_staging', row_id, 'E', TIMESTAMP '2026-07-01 07:00:00', 'svc_loader'
FROM session_staging WHERE row_status IS NULL AND NOT active
