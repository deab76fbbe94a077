SELECT p.as_of_date, p.account_number, count(*) AS positions, sum(p.notional) AS notional
FROM position_history p
WHERE NOT EXISTS (
    SELECT 1 FROM account_master m
    WHERE lower(rtrim(m.account_number)) = lower(rtrim(p.account_number)))
GROUP BY p.as_of_date, p.account_number
