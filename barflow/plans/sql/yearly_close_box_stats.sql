-- Box statistics of close per contract and calendar year.
WITH v AS (SELECT contract_id, CAST(year(date) AS INTEGER) AS year, close AS x FROM {{clean_bars}} b),
q AS (SELECT contract_id, year, count(*) AS n, avg(x) AS mean,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY 1, 2)
SELECT q.contract_id, q.year, q.n, q.mean, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v ON v.contract_id = q.contract_id AND v.year = q.year
GROUP BY ALL
