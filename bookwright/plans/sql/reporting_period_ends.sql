WITH cal AS (
    SELECT * FROM calendar_days WHERE calendar_id = 1 AND active
), d AS (
    SELECT DISTINCT p.as_of_date, o.week_offset, o.month_offset, o.quarter_offset, o.year_offset
    FROM position_history p LEFT JOIN cal o ON o.as_of_date = p.as_of_date
)
SELECT d.as_of_date,
       (SELECT max(c.as_of_date) FROM cal c WHERE c.week_end AND c.week_offset = d.week_offset) AS week_end_date,
       (SELECT max(c.as_of_date) FROM cal c WHERE c.month_end AND c.month_offset = d.month_offset - 1) AS prior_month_end,
       (SELECT max(c.as_of_date) FROM cal c WHERE c.quarter_end AND c.quarter_offset = d.quarter_offset - 1) AS prior_quarter_end,
       (SELECT max(c.as_of_date) FROM cal c WHERE c.year_end AND c.year_offset = d.year_offset - 1) AS prior_year_end
FROM d
