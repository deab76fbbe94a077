SELECT q.definition_id,
       max(d.job_name) AS job_name,
       count(*) AS runs,
       count(*) FILTER (WHERE q.status_id = 50) AS completed,
       count(*) FILTER (WHERE q.status_id = 99) AS errors,
       count(*) FILTER (WHERE s.is_open AND q.status_id NOT IN (50, 99)) AS open,
       count(*) FILTER (WHERE coalesce(s.is_open, false) = false AND q.status_id NOT IN (50, 99)) AS other,
       CAST(count(*) FILTER (WHERE q.status_id = 99) AS DOUBLE) / count(*) AS error_rate,
       min(q.as_of_date) AS first_date,
       max(q.as_of_date) AS last_date
FROM job_queue q
LEFT JOIN job_statuses s ON s.id = q.status_id
LEFT JOIN job_definitions d ON d.id = q.definition_id
WHERE q.active
GROUP BY q.definition_id
