-- Elastic volume-weighted averages over 20 and 50 rows; a zero window volume carries the value.
WITH RECURSIVE b AS (
    SELECT *, sum(volume) OVER (PARTITION BY contract_id ORDER BY rn ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS v20,
              sum(volume) OVER (PARTITION BY contract_id ORDER BY rn ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS v50
    FROM {{numbered_closes}} x),
e20(contract_id, rn, e) AS (
    SELECT contract_id, rn, close FROM b WHERE rn = 20
    UNION ALL
    SELECT b.contract_id, b.rn,
           CASE WHEN b.v20 = 0 THEN e20.e ELSE ((b.v20 - b.volume) * e20.e + b.volume * b.close) / b.v20 END
    FROM e20 JOIN b ON b.contract_id = e20.contract_id AND b.rn = e20.rn + 1
),
e50(contract_id, rn, e) AS (
    SELECT contract_id, rn, close FROM b WHERE rn = 50
    UNION ALL
    SELECT b.contract_id, b.rn,
           CASE WHEN b.v50 = 0 THEN e50.e ELSE ((b.v50 - b.volume) * e50.e + b.volume * b.close) / b.v50 END
    FROM e50 JOIN b ON b.contract_id = e50.contract_id AND b.rn = e50.rn + 1
)
SELECT b.contract_id, b.date, b.close, e20.e AS evwma_20, e50.e AS evwma_50
FROM b LEFT JOIN e20 ON e20.contract_id = b.contract_id AND e20.rn = b.rn
       LEFT JOIN e50 ON e50.contract_id = b.contract_id AND e50.rn = b.rn
