-- Stock-to-use and production surplus per country and market year.
WITH c AS (SELECT * FROM {{clean_supply_balance}} x),
w AS (SELECT country, market_year,
             max(value) FILTER (WHERE attribute = 'ending_stocks') AS es,
             max(value) FILTER (WHERE attribute = 'total_consumption') AS tc,
             max(value) FILTER (WHERE attribute = 'total_production') AS tp
      FROM c GROUP BY 1, 2)
SELECT country, market_year, CASE WHEN tc <> 0 THEN es / tc END AS stock_to_use, tp - tc AS surplus FROM w
