WITH m AS (
    SELECT lower(rtrim(account_number)) AS k, entity_id, senior_advisor,
           row_number() OVER (PARTITION BY lower(rtrim(account_number)) ORDER BY entity_id DESC) AS rn
    FROM account_master
    WHERE active AND account_number IS NOT NULL
), p AS (
    SELECT * FROM position_history WHERE as_of_date = (SELECT max(as_of_date) FROM position_history)
)
SELECT m.senior_advisor, count(DISTINCT m.entity_id) AS accounts, count(*) AS positions, sum(p.notional) AS aum
FROM p JOIN m ON m.k = lower(rtrim(p.account_number)) AND m.rn = 1
GROUP BY m.senior_advisor
