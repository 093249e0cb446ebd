-- One canonical OHLCV row per complete line.
SELECT file_id, line_no, contract_id, symbol, date, open, high, low, close, volume, open_interest
FROM {{classified_lines}} c WHERE reason IS NULL
