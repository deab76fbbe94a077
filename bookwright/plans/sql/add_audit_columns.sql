SELECT id, status_name, is_open,
       TIMESTAMP '2026-07-01 07:00:00' AS created_at, 'historical' AS created_by,
       TIMESTAMP '2026-07-01 07:00:00' AS modified_at, 'historical' AS modified_by, true AS active
FROM job_statuses
