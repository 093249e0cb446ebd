-- Wilder 20/50-row averages of every supplier series.
WITH RECURSIVE b AS (SELECT symbol, date, close, row_number() OVER (PARTITION BY symbol ORDER BY date) AS rn
                     FROM {{lineitem_supplier_bars}} x),
e20(symbol, rn, e) AS (
    SELECT symbol, 20, avg(close) FROM b WHERE rn <= 20 GROUP BY symbol HAVING count(*) = 20
    UNION ALL
    SELECT b.symbol, b.rn, b.close / 20.0 + (1 - 1 / 20.0) * e20.e
    FROM e20 JOIN b ON b.symbol = e20.symbol AND b.rn = e20.rn + 1
),
e50(symbol, rn, e) AS (
    SELECT symbol, 50, avg(close) FROM b WHERE rn <= 50 GROUP BY symbol HAVING count(*) = 50
    UNION ALL
    SELECT b.symbol, b.rn, b.close / 50.0 + (1 - 1 / 50.0) * e50.e
    FROM e50 JOIN b ON b.symbol = e50.symbol AND b.rn = e50.rn + 1
)
SELECT b.symbol, b.date, b.close, e20.e AS ema_20, e50.e AS ema_50
FROM b LEFT JOIN e20 ON e20.symbol = b.symbol AND e20.rn = b.rn
       LEFT JOIN e50 ON e50.symbol = b.symbol AND e50.rn = b.rn
