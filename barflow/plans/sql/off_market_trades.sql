-- Qualifying trades more than half of the exact daily median away from it.
WITH q AS (SELECT *, CAST(ts AS DATE) AS day FROM {{current_trades}} t WHERE price IS NOT NULL AND size > 0),
m AS (SELECT contract_id, day, median(price) AS day_median FROM q GROUP BY ALL)
SELECT trade_id, contract_id, ts, price, size, day_median
FROM q JOIN m USING (contract_id, day)
WHERE abs(price - day_median) > 0.5 * abs(day_median)
