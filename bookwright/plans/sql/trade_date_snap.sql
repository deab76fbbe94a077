WITH dates AS (
    SELECT DISTINCT purchase_date FROM position_history WHERE purchase_date IS NOT NULL
), grid AS (
    SELECT d.purchase_date, c.calendar_id
    FROM dates d, (SELECT unnest([1, 2, 3, 4, 5, 6]) AS calendar_id) c
), td AS (
    SELECT calendar_id, as_of_date FROM calendar_days WHERE active AND trade_day
), prev AS (
    SELECT g.purchase_date, g.calendar_id, t.as_of_date AS prev_trading_day
    FROM grid g ASOF LEFT JOIN td t ON g.calendar_id = t.calendar_id AND g.purchase_date >= t.as_of_date
), nxt AS (
    SELECT g.purchase_date, g.calendar_id, min(t.as_of_date) AS next_trading_day
    FROM grid g LEFT JOIN td t ON g.calendar_id = t.calendar_id AND t.as_of_date >= g.purchase_date
    GROUP BY g.purchase_date, g.calendar_id
)
SELECT prev.purchase_date, prev.calendar_id, prev.prev_trading_day, nxt.next_trading_day
FROM prev JOIN nxt USING (purchase_date, calendar_id)
