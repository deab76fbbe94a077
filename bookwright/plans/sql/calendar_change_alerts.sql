WITH rows AS (
    SELECT calendar_id, created_at, active, (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) AS d
    FROM session_staging
    WHERE calendar_id IN (SELECT DISTINCT calendar_id FROM calendar_days)
), newest AS (
    SELECT calendar_id, max(created_at) AS created_at FROM rows GROUP BY calendar_id
), days AS (
    SELECT DISTINCT r.calendar_id, r.d FROM rows r JOIN newest n USING (calendar_id, created_at) WHERE r.active AND r.d IS NOT NULL
), w AS (
    SELECT calendar_id, min(d) AS lo, max(d) AS hi FROM days GROUP BY calendar_id
)
SELECT c.calendar_id, c.as_of_date,
       CASE WHEN c.trade_day THEN 'new_closure' ELSE 'reopened' END AS change
FROM calendar_days c JOIN w ON w.calendar_id = c.calendar_id AND c.as_of_date BETWEEN w.lo AND w.hi
LEFT JOIN days x ON x.calendar_id = c.calendar_id AND x.d = c.as_of_date
WHERE c.active AND ((c.trade_day AND x.d IS NULL) OR (NOT c.trade_day AND x.d IS NOT NULL))
