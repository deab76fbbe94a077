WITH setting AS (
    SELECT CASE WHEN regexp_full_match(trim(max(lookup_value)), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(max(lookup_value)) AS INTEGER) END AS days
    FROM system_lookups
    WHERE lower(rtrim(process_name)) = 'portfoliorecon' AND lower(rtrim(lookup_name)) = 'calendarimportretentiondays'
), kept AS (
    SELECT s.* FROM session_staging s, setting
    WHERE setting.days IS NULL OR s.created_at >= TIMESTAMP '2026-07-01 07:00:00' - to_days(setting.days)
), f AS (
    SELECT row_id, row_status, calendar_id, market_open, market_close, (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) AS d,
           row_status IS NULL AND active AND (CASE WHEN regexp_full_match(trim(as_of_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?') THEN CAST(try_strptime(substr(trim(as_of_date), 1, 10), '%Y-%m-%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{8}') THEN CAST(try_strptime(trim(as_of_date), '%Y%m%d') AS DATE) WHEN regexp_full_match(trim(as_of_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(try_strptime(trim(as_of_date), '%m/%d/%Y') AS DATE) END) IS NOT NULL AS valid
    FROM kept
), r AS (
    SELECT *, valid AND row_id = max(CASE WHEN valid THEN row_id END) OVER (PARTITION BY calendar_id, d) AS survivor
    FROM f
)
SELECT row_id,
       CASE WHEN row_status = 'I' THEN 'P'
            WHEN row_status IS NOT NULL THEN row_status
            WHEN NOT valid THEN 'E'
            WHEN NOT survivor THEN 'D'
            ELSE 'C' END AS row_status
FROM r
