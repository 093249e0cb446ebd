-- LOESS (span 0.75, local quadratic, tricube weights) of close at every bar of 2021-07-01..2021-12-31,
-- x = row number; the intercept comes from weighted moments by Cramer's rule.
WITH b AS (SELECT contract_id, date, close, row_number() OVER (PARTITION BY contract_id ORDER BY date) AS x,
                  count(*) OVER (PARTITION BY contract_id) AS n
           FROM {{clean_bars}} c WHERE date BETWEEN DATE '2021-07-01' AND DATE '2021-12-31'),
pairs AS (SELECT a.contract_id, a.date, a.close AS y0, a.x AS x0, o.x, o.close AS y, abs(o.x - a.x) AS d, a.n,
                 row_number() OVER (PARTITION BY a.contract_id, a.x ORDER BY abs(o.x - a.x)) AS k
          FROM b a JOIN b o ON a.contract_id = o.contract_id),
h AS (SELECT contract_id, x0, max(d) FILTER (WHERE k = floor(0.75 * n)) AS h FROM pairs GROUP BY 1, 2),
w AS (SELECT p.*, h.h, CASE WHEN p.d < h.h THEN pow(1 - pow(p.d / h.h, 3), 3) ELSE 0 END AS w,
             (p.x - p.x0) / h.h AS u
      FROM pairs p JOIN h ON h.contract_id = p.contract_id AND h.x0 = p.x0),
m AS (SELECT contract_id, date, max(y0) AS close, max(h) AS h,
             sum(w) AS s0, sum(w * u) AS s1, sum(w * u * u) AS s2, sum(w * u * u * u) AS s3, sum(w * u * u * u * u) AS s4,
             sum(w * y) AS t0, sum(w * u * y) AS t1, sum(w * u * u * y) AS t2,
             count(DISTINCT CASE WHEN w > 0 THEN x END) AS nd
      FROM w GROUP BY 1, 2)
SELECT contract_id, date, close,
       CASE WHEN h > 0 AND nd >= 3 THEN
           (t0 * (s2 * s4 - s3 * s3) - s1 * (t1 * s4 - s3 * t2) + s2 * (t1 * s3 - s2 * t2)) /
           (s0 * (s2 * s4 - s3 * s3) - s1 * (s1 * s4 - s3 * s2) + s2 * (s1 * s3 - s2 * s2)) END AS smooth
FROM m
