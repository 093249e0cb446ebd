-- Close, volume and its LOESS overlay per bar of the explore range.
SELECT b.contract_id, b.symbol, b.date, b.close, b.volume, l.smooth
FROM {{clean_bars}} b JOIN {{explore_close_loess}} l ON l.contract_id = b.contract_id AND l.date = b.date
