-- The price sheet as distinct (date, commodity, price) rows.
SELECT DISTINCT price_date, lower(commodity) AS commodity, price
FROM (UNPIVOT commodity_prices ON raw_sugar, white_sugar, ethanol, corn, soybean, wheat, coffee, cotton, brent, usd_brl
      INTO NAME commodity VALUE price)
WHERE price IS NOT NULL
