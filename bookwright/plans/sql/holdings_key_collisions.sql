WITH k AS (
    SELECT (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) AS d, lower(rtrim(account_number)) AS a, (CASE WHEN regexp_full_match(trim(entity_id), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(entity_id) AS INTEGER) AS BIGINT) END) AS e,
           as_of_date, account_number, entity_id
    FROM holding_staging
)
SELECT d AS as_of_date, a AS account_key, e AS entity_id,
       count(DISTINCT (as_of_date, account_number, entity_id)) AS raw_variants, count(*) AS rows
FROM k
WHERE d IS NOT NULL AND e IS NOT NULL AND account_number IS NOT NULL
GROUP BY d, a, e
HAVING count(DISTINCT (as_of_date, account_number, entity_id)) > 1
