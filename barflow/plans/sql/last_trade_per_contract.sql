-- The qualifying cleaned trade with the latest ts (ties to the larger trade id) per contract.
SELECT contract_id, arg_max(trade_id, (ts, trade_id)) AS trade_id, max(ts) AS ts,
       arg_max(price, (ts, trade_id)) AS price, arg_max(size, (ts, trade_id)) AS size
FROM {{current_trades}} t WHERE price IS NOT NULL AND size > 0
GROUP BY 1
