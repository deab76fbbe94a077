SELECT lower(rtrim(account_number)) AS account_key,
       count(*) AS rows,
       count(*) FILTER (WHERE active) AS active_rows,
       count(DISTINCT entity_id) AS entity_ids
FROM account_master
WHERE account_number IS NOT NULL
GROUP BY 1
HAVING count(*) > 1
