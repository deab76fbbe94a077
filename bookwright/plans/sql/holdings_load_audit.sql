-- The lenient casts are spelled out: trimmed text, an accepted layout, then a checked parse.
WITH typed AS (
    SELECT row_id, lower(rtrim(account_number)) AS account, account_number,
           (CASE WHEN regexp_full_match(trim(entity_id), '[+-]?[0-9]+') THEN CAST(TRY_CAST(trim(entity_id) AS INTEGER) AS BIGINT) END) AS entity,
           (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) AS day,
           (CASE WHEN regexp_full_match(trim(quantity), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(quantity) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(quantity) AS DOUBLE) AS DECIMAL(38,20)) END) AS quantity,
           (CASE WHEN regexp_full_match(trim(price), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(price) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(price) AS DOUBLE) AS DECIMAL(38,20)) END) AS price,
           (CASE WHEN regexp_full_match(trim(notional), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(trim(notional) AS DOUBLE)) THEN TRY_CAST(TRY_CAST(trim(notional) AS DOUBLE) AS DECIMAL(38,20)) END) AS notional
    FROM holding_staging
    WHERE row_status = 'C'
), loaded AS (
    SELECT * FROM typed
    WHERE day IS NOT NULL AND length(rtrim(account_number)) <= 20 AND entity IS NOT NULL
    QUALIFY row_id = max(row_id) OVER (PARTITION BY day, account, entity)
), stored AS (
    SELECT as_of_date AS day, lower(rtrim(account_number)) AS account, entity_id AS entity, quantity, price, notional
    FROM position_history
), matched AS (
    SELECT s.day, l.row_id IS NULL AS extra, l.row_id IS NOT NULL AND (
               (s.quantity IS NULL) <> (l.quantity IS NULL) OR (s.price IS NULL) <> (l.price IS NULL)
               OR (s.notional IS NULL) <> (l.notional IS NULL)
               OR coalesce(abs(CAST(s.quantity AS DOUBLE) - CAST(l.quantity AS DOUBLE)) > 1e-9 * abs(CAST(l.quantity AS DOUBLE)), false)
               OR coalesce(abs(CAST(s.price AS DOUBLE) - CAST(l.price AS DOUBLE)) > 1e-9 * abs(CAST(l.price AS DOUBLE)), false)
               OR coalesce(abs(CAST(s.notional AS DOUBLE) - CAST(l.notional AS DOUBLE)) > 1e-9 * abs(CAST(l.notional AS DOUBLE)), false)
           ) AS changed
    FROM stored s LEFT JOIN loaded l USING (day, account, entity)
)
SELECT day AS as_of_date, count(*) AS loaded,
       (SELECT count(*) FROM matched m WHERE m.day = l.day) AS stored,
       count(*) FILTER (NOT EXISTS (SELECT 1 FROM stored s WHERE s.day = l.day AND s.account = l.account AND s.entity = l.entity)) AS missing,
       (SELECT count(*) FROM matched m WHERE m.day = l.day AND extra) AS extra,
       (SELECT count(*) FROM matched m WHERE m.day = l.day AND changed) AS changed
FROM loaded l
GROUP BY day
