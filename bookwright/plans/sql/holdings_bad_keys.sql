-- Lenient date and int casts spelled out: trimmed text, one accepted layout, then a checked parse.
WITH r AS (
    SELECT row_id,
           CASE WHEN (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) IS NULL THEN 'bad_date'
                WHEN account_number IS NULL THEN 'no_account'
                WHEN length(rtrim(account_number)) > 20 THEN 'long_account'
                WHEN (CASE WHEN regexp_full_match(trim(entity_id), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(entity_id) AS INTEGER) AS BIGINT) END) IS NULL THEN 'bad_entity' END AS reason
    FROM holding_staging
    WHERE row_status IS NULL AND active
)
SELECT row_id, reason FROM r WHERE reason IS NOT NULL
