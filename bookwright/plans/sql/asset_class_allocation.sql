WITH per AS (
    SELECT as_of_date, asset_class, sum(notional) AS notional
    FROM position_history
    GROUP BY as_of_date, asset_class
)
SELECT as_of_date, asset_class, notional,
       CASE WHEN sum(notional) OVER (PARTITION BY as_of_date) <> 0
            THEN CAST(notional AS DOUBLE) / CAST(sum(notional) OVER (PARTITION BY as_of_date) AS DOUBLE) END AS share
FROM per
