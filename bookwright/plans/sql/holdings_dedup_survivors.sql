WITH c AS (
    SELECT row_id, (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) AS d, lower(rtrim(account_number)) AS a, (CASE WHEN regexp_full_match(trim(entity_id), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(entity_id) AS INTEGER) AS BIGINT) END) AS e,
           account_number
    FROM holding_staging
    WHERE row_status IS NULL AND active
), v AS (
    SELECT * FROM c
    WHERE d IS NOT NULL AND account_number IS NOT NULL AND length(rtrim(account_number)) <= 20 AND e IS NOT NULL
)
SELECT row_id, d AS as_of_date, e AS entity_id, row_id = max(row_id) OVER (PARTITION BY d, a, e) AS survivor
FROM v
