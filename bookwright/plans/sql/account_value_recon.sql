WITH p AS (
    SELECT lower(rtrim(account_number)) AS k, sum(notional) AS positions_notional
    FROM position_history
    WHERE as_of_date = (SELECT max(as_of_date) FROM position_history)
    GROUP BY 1
)
SELECT m.entity_id, m.account_number, m.account_value, p.positions_notional,
       m.account_value - p.positions_notional AS difference,
       (m.account_value - p.positions_notional) IS NULL
         OR abs(m.account_value - p.positions_notional) > abs(m.account_value) * 0.01 AS mismatch
FROM account_master m
LEFT JOIN p ON p.k = lower(rtrim(m.account_number))
WHERE m.active
