SELECT DISTINCT c.as_of_date
FROM calendar_days c
WHERE c.calendar_id = 1 AND c.active AND c.trade_day
  AND c.as_of_date BETWEEN (SELECT min(as_of_date) FROM position_history)
                       AND (SELECT max(as_of_date) FROM position_history)
  AND c.as_of_date NOT IN (SELECT DISTINCT as_of_date FROM position_history)
