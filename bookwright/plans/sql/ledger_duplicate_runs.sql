SELECT definition_id, as_of_date, count(*) AS runs, min(id) AS first_id, max(id) AS last_id
FROM job_queue
WHERE active AND status_id <> 99
GROUP BY definition_id, as_of_date
HAVING count(*) > 1
