-- Double Wilder averages: the outer average runs over the inner one from its first value.
WITH RECURSIVE e AS (SELECT w.*, n.rn FROM {{wilder_ema}} w
                     JOIN {{numbered_closes}} n ON n.contract_id = w.contract_id AND n.date = w.date),
f20(contract_id, rn, f) AS (
    SELECT contract_id, 39, avg(ema_20) FROM e WHERE rn BETWEEN 20 AND 39 GROUP BY contract_id HAVING count(*) = 20
    UNION ALL
    SELECT e.contract_id, e.rn, e.ema_20 / 20.0 + (1 - 1 / 20.0) * f20.f
    FROM f20 JOIN e ON e.contract_id = f20.contract_id AND e.rn = f20.rn + 1
),
f50(contract_id, rn, f) AS (
    SELECT contract_id, 99, avg(ema_50) FROM e WHERE rn BETWEEN 50 AND 99 GROUP BY contract_id HAVING count(*) = 50
    UNION ALL
    SELECT e.contract_id, e.rn, e.ema_50 / 50.0 + (1 - 1 / 50.0) * f50.f
    FROM f50 JOIN e ON e.contract_id = f50.contract_id AND e.rn = f50.rn + 1
)
SELECT e.contract_id, e.date, e.close, 2 * e.ema_20 - f20.f AS dema_20, 2 * e.ema_50 - f50.f AS dema_50
FROM e LEFT JOIN f20 ON f20.contract_id = e.contract_id AND f20.rn = e.rn
       LEFT JOIN f50 ON f50.contract_id = e.contract_id AND f50.rn = e.rn
