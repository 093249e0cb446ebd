-- Wilder exponential averages over 20 and 50 rows by recursion from the seed mean.
WITH RECURSIVE b AS (SELECT * FROM {{numbered_closes}} x),
e20(contract_id, rn, e) AS (
    SELECT contract_id, 20, avg(close) FROM b WHERE rn <= 20 GROUP BY contract_id HAVING count(*) = 20
    UNION ALL
    SELECT b.contract_id, b.rn, b.close / 20.0 + (1 - 1 / 20.0) * e20.e
    FROM e20 JOIN b ON b.contract_id = e20.contract_id AND b.rn = e20.rn + 1
),
e50(contract_id, rn, e) AS (
    SELECT contract_id, 50, avg(close) FROM b WHERE rn <= 50 GROUP BY contract_id HAVING count(*) = 50
    UNION ALL
    SELECT b.contract_id, b.rn, b.close / 50.0 + (1 - 1 / 50.0) * e50.e
    FROM e50 JOIN b ON b.contract_id = e50.contract_id AND b.rn = e50.rn + 1
)
SELECT b.contract_id, b.date, b.close, e20.e AS ema_20, e50.e AS ema_50
FROM b LEFT JOIN e20 ON e20.contract_id = b.contract_id AND e20.rn = b.rn
       LEFT JOIN e50 ON e50.contract_id = b.contract_id AND e50.rn = b.rn
