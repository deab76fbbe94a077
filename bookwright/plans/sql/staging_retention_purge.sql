WITH setting AS (
    SELECT CASE WHEN regexp_full_match(trim(max(lookup_value)), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(max(lookup_value)) AS INTEGER) END AS days
    FROM system_lookups
    WHERE lower(rtrim(process_name)) = 'portfoliorecon' AND lower(rtrim(lookup_name)) = 'holdingsimportretentiondays'
)
SELECT h.* FROM holding_staging h, setting
WHERE setting.days IS NULL OR h.created_at >= TIMESTAMP '2026-07-01 07:00:00' - to_days(setting.days)
