-- Closes of each market's front contract, adjusted by the ratios of all later rolls.
WITH b AS (SELECT x.contract_id, x.date, x.close, c.exchange, c.commodity, c.expiry
           FROM {{clean_bars}} x JOIN contracts c USING (contract_id) WHERE c.expiry IS NOT NULL),
life AS (SELECT contract_id, exchange, commodity, expiry, min(date) AS first, least(max(date), expiry) AS last
         FROM b GROUP BY contract_id, exchange, commodity, expiry),
day AS (SELECT DISTINCT exchange, commodity, date FROM b),
front AS (SELECT d.exchange, d.commodity, d.date, arg_min(l.contract_id, (l.expiry, l.contract_id)) AS contract_id
          FROM day d JOIN life l ON l.exchange = d.exchange AND l.commodity = d.commodity
                                AND d.date BETWEEN l.first AND l.last GROUP BY ALL),
s AS (SELECT f.*, b.close, lag(f.contract_id) OVER w AS old_id, lag(f.date) OVER w AS old_date, lag(b.close) OVER w AS old_close
      FROM front f JOIN b ON b.contract_id = f.contract_id AND b.date = f.date
      WINDOW w AS (PARTITION BY f.exchange, f.commodity ORDER BY f.date)),
r AS (SELECT s.*, coalesce(old_id <> s.contract_id, false) AS is_roll,
             CASE WHEN old_id <> s.contract_id AND n.close > 0 AND old_close > 0 THEN n.close / old_close ELSE 1 END AS ratio
      FROM s LEFT JOIN b n ON n.contract_id = s.contract_id AND n.date = s.old_date)
SELECT exchange, commodity, date, contract_id, close, is_roll,
       close * coalesce(product(ratio) OVER (PARTITION BY exchange, commodity ORDER BY date DESC
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS adj_close
FROM r
