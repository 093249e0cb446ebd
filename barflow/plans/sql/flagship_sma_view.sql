-- Order bars in 1997-2000 with direction and 20/50-row averages, last 168 days of the range.
WITH b AS (SELECT * FROM {{orders_priority_bars}} x WHERE date BETWEEN DATE '1997-01-01' AND DATE '2000-12-31'),
s AS (SELECT symbol, date, open, high, low, close, CASE WHEN close > open THEN 'up' ELSE 'down' END AS direction,
             CASE WHEN row_number() OVER w >= 20 THEN avg(close) OVER (w ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) END AS sma_20,
             CASE WHEN row_number() OVER w >= 50 THEN avg(close) OVER (w ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) END AS sma_50
      FROM b WINDOW w AS (PARTITION BY symbol ORDER BY date))
SELECT * FROM s WHERE date >= DATE '2000-12-31' - INTERVAL 168 DAY
