-- Volume by UTC hour of day per contract with its share of the contract's volume.
WITH h AS (SELECT contract_id, CAST(hour(ts) AS INTEGER) AS hour, CAST(sum(size) AS BIGINT) AS volume,
                  count(*) AS n_trades
           FROM {{current_trades}} t WHERE price IS NOT NULL AND size > 0 GROUP BY 1, 2)
SELECT *, volume / sum(volume) OVER (PARTITION BY contract_id) AS volume_share FROM h
