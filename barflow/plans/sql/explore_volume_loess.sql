-- LOESS of daily volume on epoch day over an even 80-point grid of the explore range.
WITH b AS (SELECT contract_id, CAST(date_diff('day', DATE '1970-01-01', date) AS DOUBLE) AS x, volume AS y,
                  count(*) OVER (PARTITION BY contract_id) AS n
           FROM {{clean_bars}} c WHERE date BETWEEN DATE '2021-07-01' AND DATE '2021-12-31'),
span AS (SELECT contract_id, min(x) AS lo, max(x) AS hi FROM b GROUP BY 1 HAVING max(x) > min(x)),
grid AS (SELECT s.contract_id, CAST(k AS INTEGER) AS k, s.lo + (k - 1) * (s.hi - s.lo) / 79 AS g
         FROM span s, range(1, 81) r(k)),
pairs AS (SELECT g.contract_id, g.k, g.g, b.x, b.y, abs(b.x - g.g) AS d, b.n,
                 row_number() OVER (PARTITION BY g.contract_id, g.k ORDER BY abs(b.x - g.g)) AS r
          FROM grid g JOIN b ON b.contract_id = g.contract_id),
h AS (SELECT contract_id, k, max(d) FILTER (WHERE r = floor(0.75 * n)) AS h FROM pairs GROUP BY 1, 2),
w AS (SELECT p.*, h.h, CASE WHEN p.d < h.h THEN pow(1 - pow(p.d / h.h, 3), 3) ELSE 0 END AS w,
             (p.x - p.g) / h.h AS u
      FROM pairs p JOIN h ON h.contract_id = p.contract_id AND h.k = p.k),
m AS (SELECT contract_id, k, max(g) AS x, max(h) AS h,
             sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2, sum(w * u * u * u) AS s3, sum(w * u * u * u * u) AS s4,
             sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u * u * y) AS t2,
             count(DISTINCT CASE WHEN w > 0 THEN x END) AS nd
      FROM w GROUP BY 1, 2)
SELECT contract_id, k, x,
       CASE WHEN h > 0 AND nd >= 3 THEN
           (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) /
           (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)) END AS volume_fit
FROM m
