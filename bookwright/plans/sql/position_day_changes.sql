WITH dates AS (
    SELECT as_of_date, lag(as_of_date) OVER (ORDER BY as_of_date) AS prev_date
    FROM (SELECT DISTINCT as_of_date FROM position_history)
), cur AS (
    SELECT p.as_of_date, d.prev_date, p.account_number, p.entity_id, p.quantity
    FROM position_history p JOIN dates d USING (as_of_date)
    WHERE d.prev_date IS NOT NULL
), prev AS (
    SELECT d.as_of_date, p.account_number, p.entity_id, p.quantity
    FROM position_history p JOIN dates d ON d.prev_date = p.as_of_date
)
SELECT coalesce(c.as_of_date, p.as_of_date) AS as_of_date,
       coalesce(c.account_number, p.account_number) AS account_number,
       coalesce(c.entity_id, p.entity_id) AS entity_id,
       CASE WHEN p.account_number IS NULL THEN 'opened'
            WHEN c.account_number IS NULL THEN 'closed'
            ELSE 'changed' END AS change_type,
       p.quantity AS quantity_before, c.quantity AS quantity_after
FROM cur c
FULL OUTER JOIN prev p
  ON p.as_of_date = c.as_of_date AND p.account_number = c.account_number AND p.entity_id = c.entity_id
WHERE p.account_number IS NULL OR c.account_number IS NULL OR c.quantity IS DISTINCT FROM p.quantity
