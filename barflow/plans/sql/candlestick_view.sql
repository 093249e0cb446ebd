-- The technical-analysis candlestick view over 2021-07-01 to 2021-12-31.
SELECT contract_id, symbol, date, open, high, low, close, volume,
       CASE WHEN close > open THEN 'up' ELSE 'down' END AS direction,
       CAST(NULL AS DOUBLE) AS ind_20, CAST(NULL AS DOUBLE) AS ind_50,
       CAST(NULL AS DOUBLE) AS lower, CAST(NULL AS DOUBLE) AS upper
FROM {{clean_bars}} b WHERE date BETWEEN DATE '2021-07-01' AND DATE '2021-12-31'
