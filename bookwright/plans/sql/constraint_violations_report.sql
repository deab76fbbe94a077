SELECT 'job_queue.fk_definition' AS rule, count(*) AS violations
FROM job_queue q WHERE q.definition_id IS NULL OR q.definition_id NOT IN (SELECT id FROM job_definitions WHERE id IS NOT NULL)
UNION ALL
SELECT 'job_queue.fk_status', count(*)
FROM job_queue q WHERE q.status_id IS NULL OR q.status_id NOT IN (SELECT id FROM job_statuses WHERE id IS NOT NULL)
UNION ALL
SELECT 'job_definitions.fk_calendar', count(*)
FROM job_definitions d WHERE d.calendar_id IS NULL OR d.calendar_id NOT IN (SELECT DISTINCT calendar_id FROM calendar_days)
UNION ALL
SELECT 'session_staging.fk_calendar', count(*)
FROM session_staging s WHERE s.calendar_id IS NULL OR s.calendar_id NOT IN (SELECT id FROM calendar_codes WHERE id IS NOT NULL)
UNION ALL
SELECT 'account_master.nn_account_number', count(*) FROM account_master WHERE account_number IS NULL
UNION ALL
SELECT 'account_master.uq_account_number', coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM account_master WHERE account_number IS NOT NULL
      GROUP BY lower(rtrim(account_number)) HAVING count(*) > 1)
UNION ALL
SELECT 'position_history.pk', coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM position_history GROUP BY as_of_date, account_number, entity_id HAVING count(*) > 1)
UNION ALL
SELECT 'calendar_days.pk', coalesce(sum(n), 0)
FROM (SELECT count(*) AS n FROM calendar_days GROUP BY calendar_id, as_of_date HAVING count(*) > 1)
