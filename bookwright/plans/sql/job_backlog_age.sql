SELECT q.id, q.definition_id, q.status_id, q.as_of_date,
       CAST(now_row.day_offset - then_row.day_offset AS INTEGER) AS age_trading_days
FROM job_queue q
JOIN job_statuses s ON s.id = q.status_id AND s.is_open
LEFT JOIN job_definitions d ON d.id = q.definition_id
LEFT JOIN calendar_days then_row
       ON then_row.active AND then_row.calendar_id = d.calendar_id AND then_row.as_of_date = q.as_of_date
LEFT JOIN calendar_days now_row
       ON now_row.active AND now_row.calendar_id = d.calendar_id AND now_row.as_of_date = DATE '2026-07-01'
WHERE q.active
