WITH d AS (
    SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS earlier
    FROM (SELECT DISTINCT as_of_date FROM position_history)
), v AS (
    SELECT as_of_date, account_number, round(coalesce(sum(notional), 0), 6) AS value
    FROM position_history GROUP BY ALL
), e AS (
    SELECT b.as_of_date, b.account_number,
           sum(round(CAST(a.quantity AS DECIMAL(19,6)) * CAST(b.price - a.price AS DECIMAL(18,6)), 6)) AS effect
    FROM d JOIN position_history b USING (as_of_date)
    JOIN position_history a ON a.as_of_date = d.earlier AND a.account_number = b.account_number AND a.entity_id = b.entity_id
    GROUP BY ALL
), sides AS (
    SELECT d.as_of_date, v.account_number, v.value AS after, 0 AS before FROM d JOIN v USING (as_of_date) WHERE earlier IS NOT NULL
    UNION ALL
    SELECT d.as_of_date, v.account_number, 0, v.value FROM d JOIN v ON v.as_of_date = d.earlier
), s AS (
    SELECT as_of_date, account_number, sum(before) AS value_before, sum(after) AS value_after FROM sides GROUP BY ALL
)
SELECT s.*, coalesce(e.effect, 0) AS price_effect, value_after - value_before - coalesce(e.effect, 0) AS trade_effect
FROM s LEFT JOIN e USING (as_of_date, account_number)
