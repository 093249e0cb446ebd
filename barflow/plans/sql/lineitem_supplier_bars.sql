-- Daily bars per supplier.
SELECT l_suppkey AS symbol, CAST(l_shipdate AS DATE) AS date,
       arg_min(l_extendedprice, (l_orderkey, l_linenumber, l_extendedprice)) AS open,
       max(l_extendedprice) AS high, min(l_extendedprice) AS low,
       arg_max(l_extendedprice, (l_orderkey, l_linenumber, l_extendedprice)) AS close,
       CAST(count(*) AS DOUBLE) AS volume, CAST(count(DISTINCT l_orderkey) AS DOUBLE) AS open_interest
FROM lineitem
WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_extendedprice IS NOT NULL
GROUP BY 1, 2
