-- Buys after an upward crossing of the 20-row average, sold after the next downward one, filled at the next open.
WITH s AS (SELECT contract_id, date, direction, lag(direction) OVER (PARTITION BY contract_id ORDER BY date) AS before
           FROM {{sma_crossovers}} x WHERE pair = 'close_sma20'),
b AS (SELECT contract_id, symbol, date, lead(date) OVER w AS next_date, lead(open) OVER w AS next_open
      FROM {{clean_bars}} x WINDOW w AS (PARTITION BY contract_id ORDER BY date)),
o AS (SELECT s.contract_id, s.date, (SELECT min(d.date) FROM s d WHERE d.contract_id = s.contract_id AND d.direction = 'down'
                                                                  AND d.date > s.date) AS close_signal
      FROM s WHERE direction = 'up' AND (before IS NULL OR before = 'down'))
SELECT o.contract_id, e.symbol, e.next_date AS entry_date, e.next_open AS entry_price, x.next_date AS exit_date,
       x.next_open AS exit_price, (x.next_open - e.next_open) * c.multiplier AS profit
FROM o JOIN b e ON e.contract_id = o.contract_id AND e.date = o.date
       LEFT JOIN b x ON x.contract_id = o.contract_id AND x.date = o.close_signal
       JOIN contracts c ON c.contract_id = o.contract_id
WHERE e.next_date IS NOT NULL
