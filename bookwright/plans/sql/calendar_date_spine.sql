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
), w AS (
    SELECT calendar_id, min(d) AS window_start, max(d) AS window_end FROM r WHERE survivor AND calendar_id IS NOT NULL GROUP BY calendar_id
), spine AS (
    SELECT w.calendar_id,
           CAST(unnest(generate_series(least(w.window_start, min(c.as_of_date)), greatest(w.window_end, max(c.as_of_date)),
                                       INTERVAL 1 DAY)) AS DATE) AS as_of_date
    FROM w LEFT JOIN calendar_days c ON c.calendar_id = w.calendar_id
    GROUP BY w.calendar_id, w.window_start, w.window_end
), overlay AS (
    SELECT calendar_id, d AS as_of_date, (CASE WHEN regexp_full_match(trim(market_open), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(market_open), 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS market_open, (CASE WHEN regexp_full_match(trim(market_close), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(replace(trim(market_close), 'T', ' '), '%Y-%m-%d %H:%M:%S') END) AS market_close,
           'new' AS source
    FROM r WHERE survivor AND calendar_id IS NOT NULL
    UNION ALL
    SELECT c.calendar_id, c.as_of_date, c.market_open, c.market_close, 'kept'
    FROM calendar_days c JOIN w ON w.calendar_id = c.calendar_id
    WHERE c.trade_day AND c.as_of_date NOT BETWEEN w.window_start AND w.window_end
)
SELECT calendar_id, as_of_date FROM spine
