-- World sugar balance per market year.
WITH c AS (SELECT * FROM {{clean_supply_balance}} x),
y AS (SELECT market_year, count(DISTINCT country) AS n_countries,
             sum(value) FILTER (WHERE attribute = 'total_production') AS production,
             sum(value) FILTER (WHERE attribute = 'total_consumption') AS consumption,
             sum(value) FILTER (WHERE attribute = 'imports') AS imports,
             sum(value) FILTER (WHERE attribute = 'exports') AS exports,
             sum(value) FILTER (WHERE attribute = 'ending_stocks') AS ending_stocks
      FROM c GROUP BY 1)
SELECT *, production - consumption AS surplus,
       CASE WHEN consumption <> 0 THEN ending_stocks / consumption END AS stock_to_use
FROM y
