-- Pearson correlation of daily mean price levels for each pair of commodities.
WITH m AS (SELECT price_date, commodity, avg(price) AS p FROM {{long_commodity_prices}} x GROUP BY 1, 2),
names AS (SELECT * FROM (VALUES ('raw_sugar'), ('white_sugar'), ('ethanol'), ('corn'), ('soybean'), ('wheat'),
                                 ('coffee'), ('cotton'), ('brent'), ('usd_brl')) t(c)),
pairs AS (SELECT a.c AS commodity_a, b.c AS commodity_b FROM names a JOIN names b ON a.c < b.c),
j AS (SELECT a.commodity AS ca, b.commodity AS cb, a.p AS pa, b.p AS pb
      FROM m a JOIN m b ON a.price_date = b.price_date AND a.commodity < b.commodity)
SELECT p.commodity_a, p.commodity_b, count(j.pa) AS n_days,
       CASE WHEN count(j.pa) >= 2 AND var_pop(j.pa) > 0 AND var_pop(j.pb) > 0
            THEN covar_pop(j.pa, j.pb) / sqrt(var_pop(j.pa) * var_pop(j.pb)) END AS corr
FROM pairs p LEFT JOIN j ON j.ca = p.commodity_a AND j.cb = p.commodity_b
GROUP BY 1, 2
