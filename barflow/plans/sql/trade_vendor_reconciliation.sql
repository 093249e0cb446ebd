-- Trade-built daily bars beside vendor bars over the days that the trade log covers.
WITH t AS (SELECT * FROM {{daily_trade_bars}} x),
span AS (SELECT min(day) AS lo, max(day) AS hi FROM t),
v AS (SELECT b.contract_id, b.date AS day, b.close AS vendor_close, b.volume AS vendor_volume
      FROM {{clean_bars}} b JOIN span s ON b.date BETWEEN s.lo AND s.hi)
SELECT coalesce(t.contract_id, v.contract_id) AS contract_id, coalesce(t.day, v.day) AS day,
       v.vendor_close, t.close AS trade_close, t.close - v.vendor_close AS close_diff,
       v.vendor_volume, t.volume AS trade_volume, t.n_trades
FROM t FULL JOIN v ON v.contract_id = t.contract_id AND v.day = t.day
