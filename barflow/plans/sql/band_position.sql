-- %B and bandwidth per clean bar.
SELECT b.contract_id, b.date, b.close, x.lower, x.mid, x.upper,
       CASE WHEN x.upper - x.lower <> 0 THEN (b.close - x.lower) / (x.upper - x.lower) END AS pct_b,
       CASE WHEN x.mid <> 0 THEN (x.upper - x.lower) / x.mid END AS bandwidth
FROM {{clean_bars}} b JOIN {{bollinger_bands}} x ON x.contract_id = b.contract_id AND x.date = b.date
