-- Direction, body and wick bounds of every clean bar.
SELECT contract_id, date, CASE WHEN close > open THEN 'up' ELSE 'down' END AS direction,
       least(open, close) AS body_lo, greatest(open, close) AS body_hi, low AS wick_lo, high AS wick_hi
FROM {{clean_bars}} b
