-- Same-day raw sugar and energy prices.
WITH m AS (SELECT price_date, commodity, avg(price) AS p FROM {{long_commodity_prices}} x GROUP BY 1, 2)
SELECT s.price_date, e.commodity AS energy, s.p AS sugar, e.p AS energy_price
FROM m s JOIN m e ON e.price_date = s.price_date AND e.commodity IN ('brent', 'ethanol')
WHERE s.commodity = 'raw_sugar'
