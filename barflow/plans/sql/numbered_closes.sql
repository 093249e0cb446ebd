-- Clean bars numbered 1..n per contract in date order.
SELECT contract_id, date, close, volume, row_number() OVER (PARTITION BY contract_id ORDER BY date) AS rn
FROM {{clean_bars}} b
