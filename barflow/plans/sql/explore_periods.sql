-- Median gap, rows per Sunday week and rows per quarter over the explore range.
WITH b AS (SELECT contract_id, date FROM {{clean_bars}} x WHERE date BETWEEN DATE '2021-07-01' AND DATE '2021-12-31'),
g AS (SELECT contract_id, count(*) AS n,
             quantile_cont(gap, 0.5) AS median_gap_days
      FROM (SELECT contract_id, date_diff('day', lag(date) OVER (PARTITION BY contract_id ORDER BY date), date) AS gap FROM b)
      GROUP BY 1),
w AS (SELECT contract_id, quantile_cont(c, 0.5) AS frequency
      FROM (SELECT contract_id, date - CAST(dayofweek(date) AS INTEGER) AS wk, count(*) AS c FROM b GROUP BY 1, 2) GROUP BY 1),
q AS (SELECT contract_id, quantile_cont(c, 0.5) AS trend
      FROM (SELECT contract_id, date_trunc('quarter', date) AS qt, count(*) AS c FROM b GROUP BY 1, 2) GROUP BY 1)
SELECT g.contract_id, g.n, CAST(g.median_gap_days AS DOUBLE) AS median_gap_days,
       CAST(w.frequency AS DOUBLE) AS frequency, CAST(q.trend AS DOUBLE) AS trend
FROM g JOIN w USING (contract_id) JOIN q USING (contract_id)
