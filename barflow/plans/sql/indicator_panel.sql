-- Every indicator per clean bar in one wide row.
SELECT b.contract_id, b.symbol, b.date, b.close, b.volume,
       CASE WHEN b.close > b.open THEN 'up' ELSE 'down' END AS direction,
       s.sma_20, s.sma_50, e.ema_20, e.ema_50, d.dema_20, d.dema_50, v.evwma_20, v.evwma_50,
       bb.lower AS bb_lower, bb.mid AS bb_mid, bb.upper AS bb_upper
FROM {{clean_bars}} b
JOIN {{sma_20_50}} s ON s.contract_id = b.contract_id AND s.date = b.date
JOIN {{wilder_ema}} e ON e.contract_id = b.contract_id AND e.date = b.date
JOIN {{wilder_dema}} d ON d.contract_id = b.contract_id AND d.date = b.date
JOIN {{elastic_vwma}} v ON v.contract_id = b.contract_id AND v.date = b.date
JOIN {{bollinger_bands}} bb ON bb.contract_id = b.contract_id AND bb.date = b.date
