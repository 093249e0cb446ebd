-- Runs of equal values per contract and date in order of delivery.
WITH k AS (SELECT * FROM {{classified_lines}} c WHERE reason IS NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY contract_id, date, delivered_at ORDER BY file_id DESC, line_no DESC) AS rn FROM k),
v AS (SELECT *, row(open, high, low, close, volume, open_interest) AS bar,
             lag(row(open, high, low, close, volume, open_interest)) OVER (PARTITION BY contract_id, date ORDER BY delivered_at) AS old
      FROM f WHERE rn = 1)
SELECT contract_id, date, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY contract_id, date ORDER BY delivered_at) AS valid_to,
       file_id, open, high, low, close, volume, open_interest
FROM v WHERE old IS DISTINCT FROM bar
