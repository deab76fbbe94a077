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
)
SELECT row_id,
       CASE WHEN row_status = 'I' THEN 'P'
            WHEN row_status IS NOT NULL THEN row_status
            WHEN NOT valid THEN 'E'
            WHEN NOT survivor THEN 'D'
            WHEN d = (SELECT load_date FROM load) THEN 'C' END AS row_status
FROM ranked
