-- One current record per trade after resends, corrections and cancels.
WITH t AS (SELECT DISTINCT * FROM trades),
c AS (SELECT trade_id FROM t GROUP BY trade_id HAVING bool_or(coalesce(condition = 'cancel', false))),
r AS (SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at DESC,
                                   coalesce(condition = 'correct', false) DESC, price DESC NULLS LAST,
                                   size DESC NULLS LAST, contract_id DESC, ts DESC, side DESC NULLS LAST,
                                   condition DESC NULLS LAST) AS rn
      FROM t WHERE trade_id NOT IN (SELECT trade_id FROM c))
SELECT trade_id, contract_id, ts, price, size, side, condition, received_at FROM r WHERE rn = 1
