-- Daily bars per order priority.
SELECT o_orderpriority AS symbol, CAST(o_orderdate AS DATE) AS date,
       arg_min(o_totalprice, o_orderkey) AS open, max(o_totalprice) AS high, min(o_totalprice) AS low,
       arg_max(o_totalprice, o_orderkey) AS close, CAST(count(*) AS DOUBLE) AS volume,
       CAST(count(DISTINCT o_custkey) AS DOUBLE) AS open_interest
FROM orders
WHERE o_orderpriority IS NOT NULL AND o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL
GROUP BY 1, 2
