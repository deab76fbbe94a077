WITH req(lookup_name) AS (
    VALUES ('AccountsImportRetentionDays'), ('HoldingsImportRetentionDays'), ('CalendarImportRetentionDays')
), hit AS (
    SELECT r.lookup_name, max(s.lookup_value) AS lookup_value
    FROM req r
    LEFT JOIN system_lookups s
           ON lower(rtrim(s.process_name)) = 'portfoliorecon'
          AND lower(rtrim(s.lookup_name)) = lower(r.lookup_name)
    GROUP BY r.lookup_name
)
SELECT lookup_name, lookup_value,
       CASE WHEN regexp_full_match(trim(lookup_value), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(lookup_value) AS INTEGER) END AS retention_days
FROM hit
