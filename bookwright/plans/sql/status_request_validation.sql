WITH r AS (
    SELECT q.*,
           (SELECT max(s.id) FROM job_statuses s
             WHERE (q.status_id IS NULL OR s.id = q.status_id)
               AND (q.status_name IS NULL OR lower(rtrim(s.status_name)) = lower(rtrim(q.status_name)))
               AND NOT (q.status_id IS NULL AND q.status_name IS NULL)) AS resolved
    FROM status_requests q
), v AS (
    SELECT request_seq, resolved,
           CASE WHEN status_id IS NULL AND status_name IS NULL THEN 'no_status'
                WHEN resolved IS NULL THEN 'unknown_status'
                WHEN resolved = 10 THEN 'queued_not_allowed'
                WHEN resolved IN (20, 40, 50)
                     AND NOT coalesce(regexp_full_match(trim(details), '[+-]?[0-9]+')
                                      AND TRY_CAST(trim(details) AS INTEGER) IS NOT NULL, false)
                THEN 'details_not_integer' END AS reason
    FROM r
)
SELECT request_seq, CAST(resolved AS INTEGER) AS resolved_status_id, reason IS NULL AS valid, reason
FROM v
