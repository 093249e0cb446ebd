-- GDP and population growth on the previous calendar year per country.
WITH y AS (SELECT country, year, avg(gdp) AS gdp, avg(population) AS population
           FROM (SELECT DISTINCT country, year, gdp, population FROM macro_indicators) GROUP BY 1, 2)
SELECT a.country, a.year, a.gdp, a.population,
       CASE WHEN p.gdp <> 0 THEN a.gdp / p.gdp - 1 END AS gdp_growth,
       CASE WHEN p.population <> 0 THEN a.population / p.population - 1 END AS population_growth
FROM y a LEFT JOIN y p ON p.country = a.country AND p.year = a.year - 1
