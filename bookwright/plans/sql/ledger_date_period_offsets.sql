SELECT as_of_date,
       CAST(ceil(date_diff('day', DATE '1970-01-03', as_of_date) / 7.0) AS INTEGER) AS week_offset,
       CAST((year(as_of_date) * 12 + month(as_of_date)) - (1970 * 12 + 1) AS INTEGER) AS month_offset,
       CAST((year(as_of_date) * 4 + quarter(as_of_date)) - (1970 * 4 + 1) AS INTEGER) AS quarter_offset,
       CAST(year(as_of_date) - 1970 AS INTEGER) AS year_offset
FROM (SELECT DISTINCT as_of_date FROM job_queue)
