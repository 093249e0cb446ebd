-- 20- and 50-row simple averages of close over each contract's full history.
SELECT contract_id, date, close,
       CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
       CASE WHEN row_number() OVER w >= 50 THEN avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50
FROM {{clean_bars}} b
WINDOW w AS (PARTITION BY contract_id ORDER BY date)
