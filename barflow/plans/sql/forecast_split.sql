-- Closes strictly inside 2021-01-15..2022-03-01, the first floor(0.9*n) rows of each contract marked train.
WITH r AS (SELECT contract_id, date, close,
                  CAST(row_number() OVER (PARTITION BY contract_id ORDER BY date) AS INTEGER) AS row_num,
                  count(*) OVER (PARTITION BY contract_id) AS n
           FROM {{clean_bars}} b WHERE date > DATE '2021-01-15' AND date < DATE '2022-03-01')
SELECT contract_id, date, close, row_num,
       CASE WHEN row_num <= floor(CAST(n AS DOUBLE) * 0.9) THEN 'train' ELSE 'test' END AS split
FROM r
