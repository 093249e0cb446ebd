-- 20-row bands two population deviations around the typical price.
WITH t AS (SELECT contract_id, date, (high + low + close) / 3.0 AS tp,
                  row_number() OVER (PARTITION BY contract_id ORDER BY date) AS rn
           FROM {{clean_bars}} b),
m AS (SELECT contract_id, date, rn,
             avg(tp) OVER w AS mid, stddev_pop(tp) OVER w AS sd
      FROM t WINDOW w AS (PARTITION BY contract_id ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT contract_id, date,
       CASE WHEN rn >= 20 THEN mid - 2 * sd END AS lower,
       CASE WHEN rn >= 20 THEN mid END AS mid,
       CASE WHEN rn >= 20 THEN mid + 2 * sd END AS upper
FROM m
