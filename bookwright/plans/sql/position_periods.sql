WITH d AS (
    SELECT as_of_date, row_number() OVER (ORDER BY as_of_date) AS n FROM (SELECT DISTINCT as_of_date FROM position_history)
), h AS (
    -- Within one quantity, a run of consecutive dates keeps the same distance to its row number.
    SELECT as_of_date, account_number, entity_id, quantity,
           n - row_number() OVER (PARTITION BY account_number, entity_id, quantity ORDER BY n) AS run
    FROM position_history JOIN d USING (as_of_date)
)
SELECT account_number, entity_id, quantity, min(as_of_date) AS valid_from, max(as_of_date) AS valid_to,
       count(*) AS holding_dates, max(as_of_date) = (SELECT max(as_of_date) FROM d) AS is_current
FROM h
GROUP BY account_number, entity_id, quantity, run
