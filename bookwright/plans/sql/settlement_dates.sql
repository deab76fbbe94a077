WITH dates AS (
    SELECT DISTINCT purchase_date FROM position_history WHERE purchase_date IS NOT NULL
), cal AS (
    SELECT * FROM calendar_days WHERE calendar_id = 1 AND active
)
SELECT d.purchase_date, t.as_of_date AS settle_date
FROM dates d
LEFT JOIN cal b ON b.as_of_date = d.purchase_date
LEFT JOIN cal t ON t.trade_day AND t.day_offset = b.day_offset + 2
