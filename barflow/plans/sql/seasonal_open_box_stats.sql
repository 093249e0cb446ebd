-- Box statistics of the open per contract, calendar feature and bucket.
WITH b AS (SELECT contract_id, date, open FROM {{clean_bars}} x),
v AS (
    SELECT contract_id, 'weekday' AS feature, CAST(dayofweek(date) + 1 AS INTEGER) AS bucket, open AS x FROM b
    UNION ALL SELECT contract_id, 'week', CAST((dayofyear(date) - 1) // 7 + 1 AS INTEGER), open FROM b
    UNION ALL SELECT contract_id, 'month', CAST(month(date) AS INTEGER), open FROM b
    UNION ALL SELECT contract_id, 'quarter', CAST(quarter(date) AS INTEGER), open FROM b
    UNION ALL SELECT contract_id, 'year', CAST(year(date) AS INTEGER), open FROM b
),
q AS (SELECT contract_id, feature, bucket, count(*) AS n, avg(x) AS mean,
             quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
      FROM v GROUP BY 1, 2, 3)
SELECT q.contract_id, q.feature, q.bucket, q.n, q.mean, q.q1, q.median, q.q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(x) FILTER (WHERE x <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN v ON v.contract_id = q.contract_id AND v.feature = q.feature AND v.bucket = q.bucket
GROUP BY ALL
