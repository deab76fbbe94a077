WITH setting AS (
    SELECT CASE WHEN regexp_full_match(trim(max(lookup_value)), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(max(lookup_value)) AS INTEGER) END AS days
    FROM system_lookups
    WHERE lower(rtrim(process_name)) = 'portfoliorecon' AND lower(rtrim(lookup_name)) = 'holdingsimportretentiondays'
), kept AS (
    SELECT h.* FROM holding_staging h, setting
    WHERE setting.days IS NULL OR h.created_at >= TIMESTAMP '2026-07-01 07:00:00' - to_days(setting.days)
), c AS (
    SELECT row_id, row_status, active, account_number, (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) AS d, lower(rtrim(account_number)) AS a,
           (CASE WHEN regexp_full_match(trim(entity_id), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(entity_id) AS INTEGER) AS BIGINT) END) AS e
    FROM kept
), flagged AS (
    SELECT *,
           row_status IS NULL AND active AND d IS NOT NULL AND account_number IS NOT NULL
             AND length(rtrim(account_number)) <= 20 AND e IS NOT NULL AS valid
    FROM c
), ranked AS (
    SELECT *, valid AND row_id = max(CASE WHEN valid THEN row_id END) OVER (PARTITION BY d, a, e) AS survivor
    FROM flagged
), load AS (
    SELECT max(d) AS load_date FROM ranked WHERE survivor
), survivors AS (
    SELECT k.* FROM kept k JOIN ranked r ON r.row_id = k.row_id WHERE r.survivor
), typed AS (
    SELECT row_id, (CASE WHEN regexp_full_match(trim(entity_id), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(entity_id) AS INTEGER) AS BIGINT) END) AS entity_id, (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) AS as_of_date, rtrim(account_number) AS account_number,
       security_name, cusip, symbol, asset_class, strategy,
       (CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(quantity) AS DOUBLE) AS DECIMAL(38,20)) END) AS quantity, (CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(price) AS DOUBLE) AS DECIMAL(38,20)) END) AS price, (CASE WHEN regexp_full_match(trim(notional), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(notional) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(notional) AS DOUBLE) AS DECIMAL(38,20)) END) AS notional,
       (CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(purchase_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(purchase_date), '[0-9]{8}') THEN CAST(try_strptime(trim(purchase_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(purchase_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(purchase_date), '%m/%d/%Y') AS DATE) END) AS purchase_date
    FROM survivors
)
SELECT p.* FROM position_history p
WHERE p.as_of_date NOT IN (SELECT DISTINCT as_of_date FROM typed)
UNION ALL
SELECT as_of_date, account_number, entity_id, security_name, cusip, symbol, asset_class, strategy,
       quantity, price, notional, purchase_date,
       TIMESTAMP '2026-07-01 07:00:00' AS created_at, 'svc_loader' AS created_by,
       TIMESTAMP '2026-07-01 07:00:00' AS modified_at, 'svc_loader' AS modified_by, true AS active
FROM typed
