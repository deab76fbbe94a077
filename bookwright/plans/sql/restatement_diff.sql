WITH c AS (
    SELECT row_id, (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) AS d, lower(rtrim(account_number)) AS a, (CASE WHEN regexp_full_match(trim(entity_id), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(entity_id) AS INTEGER) AS BIGINT) END) AS e,
           account_number
    FROM holding_staging
    WHERE row_status IS NULL AND active
), v AS (
    SELECT * FROM c
    WHERE d IS NOT NULL AND account_number IS NOT NULL AND length(rtrim(account_number)) <= 20 AND e IS NOT NULL
), s AS (
    SELECT row_id, d FROM v QUALIFY row_id = max(row_id) OVER (PARTITION BY d, a, e)
), load AS (
    SELECT max(d) AS load_date FROM s
), typed AS (
    SELECT row_id, (CASE WHEN regexp_full_match(trim(entity_id), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(entity_id) AS INTEGER) AS BIGINT) END) AS entity_id, (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) AS as_of_date, rtrim(account_number) AS account_number,
       security_name, cusip, symbol, asset_class, strategy,
       (CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(quantity) AS DOUBLE) AS DECIMAL(38,20)) END) AS quantity, (CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(price) AS DOUBLE) AS DECIMAL(38,20)) END) AS price, (CASE WHEN regexp_full_match(trim(notional), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(notional) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(notional) AS DOUBLE) AS DECIMAL(38,20)) END) AS notional,
       (CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(purchase_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(purchase_date), '[0-9]{8}') THEN CAST(try_strptime(trim(purchase_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(purchase_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(purchase_date), '%m/%d/%Y') AS DATE) END) AS purchase_date
    FROM holding_staging WHERE row_id IN (SELECT row_id FROM s)
), n AS (
    SELECT * FROM typed WHERE as_of_date = (SELECT load_date FROM load)
), o AS (
    SELECT * FROM position_history WHERE as_of_date = (SELECT load_date FROM load)
)
SELECT coalesce(n.as_of_date, o.as_of_date) AS as_of_date,
       coalesce(n.account_number, o.account_number) AS account_number,
       coalesce(n.entity_id, o.entity_id) AS entity_id,
       CASE WHEN o.entity_id IS NULL THEN 'added' WHEN n.entity_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.quantity AS old_quantity, n.quantity AS new_quantity
FROM n FULL OUTER JOIN o
  ON lower(rtrim(n.account_number)) = lower(rtrim(o.account_number)) AND n.entity_id = o.entity_id
WHERE o.entity_id IS NULL OR n.entity_id IS NULL
   OR n.quantity IS DISTINCT FROM o.quantity OR n.price IS DISTINCT FROM o.price
   OR n.notional IS DISTINCT FROM o.notional
