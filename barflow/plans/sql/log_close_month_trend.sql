-- Least squares of log close on a day trend with one intercept per month.
WITH v AS (SELECT contract_id, date, ln(close) AS y, CAST(date_diff('day', DATE '1970-01-01', date) AS DOUBLE) AS t,
                  month(date) AS m
           FROM {{clean_bars}} b WHERE close > 0),
d AS (SELECT *, t - avg(t) OVER (PARTITION BY contract_id, m) AS dt, avg(y) OVER (PARTITION BY contract_id, m) AS my FROM v),
s AS (SELECT *, sum(dt * (y - my)) OVER (PARTITION BY contract_id) AS num,
             sum(dt * dt) OVER (PARTITION BY contract_id) AS den FROM d)
SELECT contract_id, date, y AS log_close, CASE WHEN den <> 0 THEN num / den END AS slope,
       CASE WHEN den <> 0 THEN my + num / den * dt END AS fitted
FROM s
