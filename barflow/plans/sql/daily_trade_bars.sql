-- Daily OHLCV bars with trade count and VWAP from qualifying cleaned trades.
SELECT contract_id, CAST(ts AS DATE) AS day,
       arg_min(price, (ts, trade_id)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (ts, trade_id)) AS close, CAST(sum(size) AS BIGINT) AS volume, count(*) AS n_trades,
       sum(price * size) / sum(size) AS vwap
FROM {{current_trades}} t WHERE price IS NOT NULL AND size > 0
GROUP BY 1, 2
