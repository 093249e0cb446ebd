-- One row per clean bar and consistency rule it breaks.
SELECT contract_id, date, rule FROM (
    SELECT contract_id, date, 'high_below_low' AS rule FROM {{clean_bars}} b WHERE high < low
    UNION ALL SELECT contract_id, date, 'open_outside' FROM {{clean_bars}} b WHERE open < low OR open > high
    UNION ALL SELECT contract_id, date, 'close_outside' FROM {{clean_bars}} b WHERE close < low OR close > high
    UNION ALL SELECT contract_id, date, 'nonpositive_price' FROM {{clean_bars}} b
              WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
    UNION ALL SELECT contract_id, date, 'negative_count' FROM {{clean_bars}} b WHERE volume < 0 OR open_interest < 0
)
