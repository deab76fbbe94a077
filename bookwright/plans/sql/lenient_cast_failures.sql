WITH t AS (SELECT * FROM holding_staging)
SELECT 'entity_id' AS column_name, count(*) FILTER (WHERE coalesce(trim(entity_id), '') <> '') AS non_empty,
       count(*) FILTER (WHERE coalesce(trim(entity_id), '') <> '' AND (CASE WHEN regexp_full_match(trim(entity_id), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(entity_id) AS INTEGER) AS BIGINT) END) IS NULL) AS failed FROM t
UNION ALL
SELECT 'as_of_date', count(*) FILTER (WHERE coalesce(trim(as_of_date), '') <> ''),
       count(*) FILTER (WHERE coalesce(trim(as_of_date), '') <> '' AND (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) IS NULL) FROM t
UNION ALL
SELECT 'purchase_date', count(*) FILTER (WHERE coalesce(trim(purchase_date), '') <> ''),
       count(*) FILTER (WHERE coalesce(trim(purchase_date), '') <> '' AND (CASE WHEN regexp_full_match(trim(purchase_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(purchase_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(purchase_date), '[0-9]{8}') THEN CAST(try_strptime(trim(purchase_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(purchase_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(purchase_date), '%m/%d/%Y') AS DATE) END) IS NULL) FROM t
UNION ALL
SELECT 'quantity', count(*) FILTER (WHERE coalesce(trim(quantity), '') <> ''),
       count(*) FILTER (WHERE coalesce(trim(quantity), '') <> '' AND (CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(quantity) AS DOUBLE) AS DECIMAL(38,20)) END) IS NULL) FROM t
UNION ALL
SELECT 'price', count(*) FILTER (WHERE coalesce(trim(price), '') <> ''),
       count(*) FILTER (WHERE coalesce(trim(price), '') <> '' AND (CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(price) AS DOUBLE) AS DECIMAL(38,20)) END) IS NULL) FROM t
UNION ALL
SELECT 'notional', count(*) FILTER (WHERE coalesce(trim(notional), '') <> ''),
       count(*) FILTER (WHERE coalesce(trim(notional), '') <> '' AND (CASE WHEN regexp_full_match(trim(notional), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(notional) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(notional) AS DOUBLE) AS DECIMAL(38,20)) END) IS NULL) FROM t
