WITH m AS (
    SELECT lower(rtrim(account_number)) AS k, account_name, senior_advisor,
           row_number() OVER (PARTITION BY lower(rtrim(account_number)) ORDER BY entity_id DESC) AS rn
    FROM account_master
    WHERE active AND account_number IS NOT NULL
), per AS (
    SELECT as_of_date, account_number, count(*) AS positions, sum(notional) AS total_notional
    FROM position_history
    GROUP BY as_of_date, account_number
)
SELECT per.as_of_date, per.account_number, per.positions, per.total_notional, m.account_name, m.senior_advisor
FROM per LEFT JOIN m ON m.k = lower(rtrim(per.account_number)) AND m.rn = 1
