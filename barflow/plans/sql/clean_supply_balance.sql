-- Supply balance with trimmed countries, repeats once and conflicting values averaged.
SELECT country, market_year, attribute, avg(value) AS value
FROM (SELECT DISTINCT regexp_replace(country, '^\s+|\s+$', '', 'g') AS country, market_year, attribute, unit, value
      FROM supply_balance)
GROUP BY 1, 2, 3
