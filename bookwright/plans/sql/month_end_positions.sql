SELECT p.as_of_date, count(DISTINCT p.account_number) AS accounts, count(*) AS positions,
       sum(p.notional) AS total_notional
FROM position_history p
WHERE p.as_of_date IN (
    SELECT as_of_date FROM calendar_days WHERE calendar_id = 1 AND active AND month_end)
GROUP BY p.as_of_date
