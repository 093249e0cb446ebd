-- Hammer and three-white-soldiers flags.
WITH l AS (SELECT contract_id, date, open, high, low, close,
                  lag(open, 1) OVER w AS o1, lag(open, 2) OVER w AS o2,
                  lag(close, 1) OVER w AS c1, lag(close, 2) OVER w AS c2
           FROM {{clean_bars}} b WINDOW w AS (PARTITION BY contract_id ORDER BY date))
SELECT contract_id, date, 'hammer' AS pattern FROM l
WHERE abs(close - open) > 0 AND least(open, close) - low >= 2 * abs(close - open)
  AND high - greatest(open, close) <= abs(close - open)
UNION ALL
SELECT contract_id, date, 'three_white_soldiers' FROM l
WHERE c2 > o2 AND c1 > o1 AND close > open AND c1 > c2 AND close > c1
  AND o1 >= least(o2, c2) AND o1 <= greatest(o2, c2)
  AND open >= least(o1, c1) AND open <= greatest(o1, c1)
