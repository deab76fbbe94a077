WITH per AS (
    SELECT as_of_date, entity_id, sum(notional) AS total_notional, count(DISTINCT account_number) AS holders
    FROM position_history
    GROUP BY as_of_date, entity_id
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY as_of_date ORDER BY total_notional DESC, entity_id ASC) AS rank
    FROM per WHERE total_notional IS NOT NULL
)
SELECT as_of_date, CAST(rank AS INTEGER) AS rank, entity_id, total_notional, holders
FROM ranked WHERE rank <= 10
