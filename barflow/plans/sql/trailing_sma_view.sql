-- Full-history averages shown for the 168 days up to 2021-12-31.
SELECT * FROM {{sma_20_50}} s WHERE date BETWEEN DATE '2021-12-31' - INTERVAL 168 DAY AND DATE '2021-12-31'
