WITH grid AS (
    SELECT d.as_of_date, c.calendar_id, p.part, s.shift, a.adjust
    FROM (SELECT DISTINCT as_of_date FROM job_queue) d,
         (SELECT unnest([1, 5, 6, 9]) AS calendar_id) c,
         (SELECT unnest(['Day', 'w', 'Month ', 'q', 'YEAR', 'Days', ' D', NULL]) AS part) p,
         (SELECT unnest([-3, 0, 2]) AS shift) s,
         (SELECT unnest([-1, 0, 1, 2, NULL]) AS adjust) a
), cal AS (
    SELECT * FROM calendar_days WHERE active
), g AS (
    SELECT grid.*,
           CASE WHEN lower(rtrim(part)) IN ('day', 'd') THEN 'D'
                WHEN lower(rtrim(part)) IN ('week', 'w') THEN 'W'
                WHEN lower(rtrim(part)) IN ('month', 'm') THEN 'M'
                WHEN lower(rtrim(part)) IN ('quarter', 'q') THEN 'Q'
                WHEN lower(rtrim(part)) IN ('year', 'y') THEN 'Y' END AS code
    FROM grid
), b AS (
    SELECT g.*,
           CASE WHEN adjust = -1 THEN (SELECT max(c.as_of_date) FROM cal c
                                       WHERE c.calendar_id = g.calendar_id AND c.trade_day AND c.as_of_date <= g.as_of_date)
                WHEN adjust = 1 THEN (SELECT min(c.as_of_date) FROM cal c
                                      WHERE c.calendar_id = g.calendar_id AND c.trade_day AND c.as_of_date >= g.as_of_date)
                ELSE as_of_date END AS basis,
           (SELECT max(c.trade_day) FROM cal c WHERE c.calendar_id = g.calendar_id AND c.as_of_date = g.as_of_date) AS date_trades
    FROM g
), t AS (
    SELECT b.*,
           CASE b.code WHEN 'D' THEN o.day_offset WHEN 'W' THEN o.week_offset WHEN 'M' THEN o.month_offset
                       WHEN 'Q' THEN o.quarter_offset WHEN 'Y' THEN o.year_offset END
             + b.shift
             + CASE WHEN b.code = 'D' AND b.shift < 0 AND b.adjust = 0 AND NOT coalesce(b.date_trades, false)
                    THEN 1 ELSE 0 END AS target
    FROM b LEFT JOIN cal o ON o.calendar_id = b.calendar_id AND o.as_of_date = b.basis
)
SELECT as_of_date, calendar_id, part, shift, adjust,
       CASE WHEN code IS NOT NULL AND (adjust IS NULL OR adjust IN (-1, 0, 1)) THEN
           (SELECT max(c.as_of_date) FROM cal c
             WHERE c.calendar_id = t.calendar_id
               AND CASE t.code WHEN 'D' THEN c.trade_day AND c.day_offset = t.target
                               WHEN 'W' THEN c.week_end AND c.week_offset = t.target
                               WHEN 'M' THEN c.month_end AND c.month_offset = t.target
                               WHEN 'Q' THEN c.quarter_end AND c.quarter_offset = t.target
                               WHEN 'Y' THEN c.year_end AND c.year_offset = t.target END) END AS result
FROM t
