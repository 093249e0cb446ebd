-- The 30 calendar days after each contract's last bar in the forecast range.
WITH l AS (SELECT contract_id, max(date) AS last FROM {{forecast_split}} s GROUP BY 1)
SELECT contract_id, CAST(last + step * INTERVAL 1 DAY AS DATE) AS date, CAST(step AS INTEGER) AS step
FROM l, range(1, 31) r(step)
