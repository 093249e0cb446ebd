-- Return, volatility and worst fall of every contract from 2021-07-01 to 2021-12-31.
WITH b AS (SELECT contract_id, symbol, date, close, max(close) OVER w AS top, ln(close / lag(close) OVER w) AS change
           FROM {{clean_bars}} x WHERE close > 0 AND date BETWEEN DATE '2021-07-01' AND DATE '2021-12-31'
           WINDOW w AS (PARTITION BY contract_id ORDER BY date)),
a AS (SELECT contract_id, symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars,
             arg_max(close, date) / arg_min(close, date) - 1 AS total_return,
             CASE WHEN count(*) >= 3 THEN stddev_samp(change) END AS volatility, max(1 - close / top) AS max_drawdown
      FROM b GROUP BY ALL)
SELECT *, CAST(row_number() OVER (ORDER BY total_return DESC, contract_id) AS INTEGER) AS return_rank FROM a
