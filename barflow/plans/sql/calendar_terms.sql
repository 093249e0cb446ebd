-- Calendar terms and log close per clean bar.
SELECT contract_id, date, CAST(date_diff('day', DATE '1970-01-01', date) AS INTEGER) AS epoch_day,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, strftime(date, '%b') AS month_label,
       CAST(dayofweek(date) + 1 AS INTEGER) AS weekday, strftime(date, '%a') AS weekday_label,
       CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER) AS week,
       CASE WHEN close > 0 THEN ln(close) END AS log_close
FROM {{clean_bars}} b
