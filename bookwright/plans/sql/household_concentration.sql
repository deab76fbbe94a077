WITH m AS (
    SELECT lower(rtrim(account_number)) AS k, entity_id AS account, relationship
    FROM account_master
    WHERE active AND account_number IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(rtrim(account_number)) ORDER BY entity_id DESC) = 1
), p AS (
    SELECT m.relationship, m.account, h.entity_id, h.notional
    FROM position_history h JOIN m ON m.k = lower(rtrim(h.account_number))
    WHERE h.as_of_date = (SELECT max(as_of_date) FROM position_history)
), s AS (
    SELECT relationship, entity_id, sum(notional) AS total FROM p GROUP BY ALL
), top AS (
    SELECT relationship, entity_id AS top_entity_id, total AS top_notional FROM s WHERE total IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY relationship ORDER BY total DESC, entity_id) = 1
), r AS (
    SELECT relationship, count(DISTINCT account) AS accounts, count(DISTINCT entity_id) AS securities, sum(notional) AS aum
    FROM p GROUP BY ALL
)
SELECT r.*, top_entity_id, top_notional,
       CASE WHEN aum <> 0 THEN CAST(top_notional AS DOUBLE) / CAST(aum AS DOUBLE) END AS top_share
FROM r LEFT JOIN top ON top.relationship IS NOT DISTINCT FROM r.relationship
