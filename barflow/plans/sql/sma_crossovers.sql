-- Close crossing its 20-row average and the 20-row average crossing the 50-row one.
WITH s AS (SELECT * FROM {{sma_20_50}} x),
l AS (SELECT contract_id, date, close, sma_20, sma_50,
             lag(close) OVER w AS p_close, lag(sma_20) OVER w AS p_sma_20, lag(sma_50) OVER w AS p_sma_50
      FROM s WINDOW w AS (PARTITION BY contract_id ORDER BY date)),
pairs AS (
    SELECT contract_id, date, 'close_sma20' AS pair, close AS a, sma_20 AS b, p_close AS pa, p_sma_20 AS pb FROM l
    UNION ALL
    SELECT contract_id, date, 'sma20_sma50', sma_20, sma_50, p_sma_20, p_sma_50 FROM l
)
SELECT contract_id, date, pair,
       CASE WHEN pa <= pb AND a > b THEN 'up' ELSE 'down' END AS direction, a, b
FROM pairs
WHERE a IS NOT NULL AND b IS NOT NULL AND pa IS NOT NULL AND pb IS NOT NULL
  AND ((pa <= pb AND a > b) OR (pa >= pb AND a < b))
