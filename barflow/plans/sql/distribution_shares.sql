-- Shares of exports, consumption and ending stocks in total distribution.
WITH c AS (SELECT * FROM {{clean_supply_balance}} x),
t AS (SELECT country, market_year, value AS total FROM c
      WHERE attribute = 'total_distribution' AND value IS NOT NULL AND value <> 0)
SELECT c.country, c.market_year, c.attribute, c.value, c.value / t.total AS share
FROM c JOIN t ON t.country = c.country AND t.market_year = c.market_year
WHERE c.attribute IN ('exports', 'human_consumption', 'other_consumption', 'ending_stocks') AND c.value IS NOT NULL
