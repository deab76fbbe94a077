WITH cal AS (
    SELECT * FROM calendar_days WHERE active
), x AS (
    SELECT q.id, q.as_of_date, q.status_id, q.details, s.status_name, d.job_name, d.calendar_id,
           d.relative_start, d.relative_end, d.query_template, d.import_step, d.load_step, d.load_parameter,
           b.day_offset AS off, b.trade_day AS td
    FROM job_queue q
    JOIN job_statuses s ON s.id = q.status_id AND s.is_open
    LEFT JOIN job_definitions d ON d.id = q.definition_id
    LEFT JOIN cal b ON b.calendar_id = d.calendar_id AND b.as_of_date = q.as_of_date
    WHERE q.active
), y AS (
    SELECT x.*,
           (SELECT max(c.as_of_date) FROM cal c WHERE c.calendar_id = x.calendar_id AND c.trade_day
              AND c.day_offset = x.off + x.relative_start
                  + CASE WHEN x.relative_start < 0 AND NOT x.td THEN 1 ELSE 0 END) AS start_date,
           (SELECT max(c.as_of_date) FROM cal c WHERE c.calendar_id = x.calendar_id AND c.trade_day
              AND c.day_offset = x.off + x.relative_end
                  + CASE WHEN x.relative_end < 0 AND NOT x.td THEN 1 ELSE 0 END) AS end_date
    FROM x
)
SELECT id, job_name, as_of_date, status_name, start_date, end_date,
       CASE status_id WHEN 10 THEN 'request_export' WHEN 20 THEN 'check_export'
                      WHEN 30 THEN 'import' WHEN 40 THEN 'load' END AS action,
       CASE status_id WHEN 30 THEN import_step WHEN 40 THEN load_step END AS target,
       CASE status_id
            WHEN 10 THEN CASE WHEN query_template IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
                              THEN replace(replace(query_template, '__StartDate__', strftime(start_date, '%Y-%m-%d')),
                                           '__EndDate__', strftime(end_date, '%Y-%m-%d')) END
            WHEN 20 THEN details
            WHEN 30 THEN details
            WHEN 40 THEN CASE WHEN load_parameter IS NOT NULL THEN strftime(end_date, '%Y-%m-%d') END END AS argument
FROM y
