SELECT id, code,
       CAST(DATE '2026-07-01' - INTERVAL 30 DAY AS DATE) AS start_date,
       CAST(DATE '2026-07-01' + INTERVAL 730 DAY AS DATE) AS end_date
FROM calendar_codes
WHERE active
