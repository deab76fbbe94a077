WITH base AS (
    SELECT *,
           min(CASE WHEN trade_day THEN as_of_date END) OVER (
               PARTITION BY calendar_id ORDER BY as_of_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS nbd,
           sum(CASE WHEN trade_day THEN 1 ELSE 0 END) OVER (
               PARTITION BY calendar_id ORDER BY as_of_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
           sum(CASE WHEN trade_day AND as_of_date <= DATE '1970-01-01' THEN 1 ELSE 0 END) OVER (PARTITION BY calendar_id) AS zero_count,
           max(as_of_date) OVER (PARTITION BY calendar_id) AS spine_end
    FROM calendar_days
), derived AS (
    SELECT *,
           CAST(ceil(date_diff('day', DATE '1970-01-03', as_of_date) / 7.0) AS INTEGER) AS e_week_offset,
           CAST(ceil(date_diff('day', DATE '1970-01-03', nbd) / 7.0) AS INTEGER) AS next_week,
           trade_day AND month(coalesce(nbd, spine_end)) <> month(as_of_date) AS e_month_end
    FROM base
), checked AS (
    SELECT calendar_id,
           next_business_day IS NOT DISTINCT FROM nbd
           AND week_end IS NOT DISTINCT FROM (trade_day AND (nbd IS NULL OR next_week <> e_week_offset))
           AND month_end IS NOT DISTINCT FROM e_month_end
           AND quarter_end IS NOT DISTINCT FROM (e_month_end AND month(as_of_date) IN (3, 6, 9, 12))
           AND year_end IS NOT DISTINCT FROM (e_month_end AND month(as_of_date) = 12)
           AND day_offset IS NOT DISTINCT FROM CAST(running - zero_count AS INTEGER)
           AND week_offset IS NOT DISTINCT FROM e_week_offset
           AND month_offset IS NOT DISTINCT FROM CAST((year(as_of_date) * 12 + month(as_of_date)) - (1970 * 12 + 1) AS INTEGER)
           AND quarter_offset IS NOT DISTINCT FROM CAST((year(as_of_date) * 4 + quarter(as_of_date)) - (1970 * 4 + 1) AS INTEGER)
           AND year_offset IS NOT DISTINCT FROM CAST(year(as_of_date) - 1970 AS INTEGER) AS ok
    FROM derived
)
SELECT calendar_id, count(*) AS total, count(*) FILTER (WHERE ok) AS passed,
       count(*) FILTER (WHERE NOT ok) AS failed,
       CAST(count(*) FILTER (WHERE ok) AS DOUBLE) / count(*) AS pass_rate
FROM checked
GROUP BY calendar_id
