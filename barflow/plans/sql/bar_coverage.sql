-- First and last bar, bar count and weekdays without a bar per contract.
WITH b AS (SELECT * FROM {{clean_bars}} x),
s AS (SELECT contract_id, max(symbol) AS symbol, min(date) AS first_date, max(date) AS last_date,
             count(*) AS n_bars, count(*) FILTER (WHERE isodow(date) <= 5) AS weekday_bars
      FROM b GROUP BY contract_id)
SELECT contract_id, symbol, first_date, last_date, n_bars,
       (SELECT count(*) FROM range(first_date, last_date + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)
        WHERE isodow(r.d) <= 5) - weekday_bars AS missing_weekdays
FROM s
