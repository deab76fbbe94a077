WITH r AS (
    SELECT q.*,
           (SELECT max(s.id) FROM job_statuses s
             WHERE (q.status_id IS NULL OR s.id = q.status_id)
               AND (q.status_name IS NULL OR lower(rtrim(s.status_name)) = lower(rtrim(q.status_name)))
               AND NOT (q.status_id IS NULL AND q.status_name IS NULL)) AS resolved
    FROM status_requests q
), v AS (
    SELECT * FROM r
    WHERE resolved IS NOT NULL AND resolved <> 10
      AND (resolved NOT IN (20, 40, 50)
           OR coalesce(regexp_full_match(trim(details), '[+-]?[0-9]+') AND TRY_CAST(trim(details) AS INTEGER) IS NOT NULL, false))
), last AS (
    SELECT job_id, resolved, details FROM v QUALIFY request_seq = max(request_seq) OVER (PARTITION BY job_id)
)
SELECT q.id, q.definition_id, q.as_of_date,
       CASE WHEN l.job_id IS NOT NULL THEN CAST(l.resolved AS INTEGER) ELSE q.status_id END AS status_id,
       CASE WHEN l.job_id IS NOT NULL THEN l.details ELSE q.details END AS details,
       q.created_at, q.created_by,
       CASE WHEN l.job_id IS NOT NULL THEN TIMESTAMP '2026-07-01 07:00:00' ELSE q.modified_at END AS modified_at,
       CASE WHEN l.job_id IS NOT NULL THEN 'ops_batch' ELSE q.modified_by END AS modified_by,
       q.active
FROM job_queue q LEFT JOIN last l ON l.job_id = q.id
