-- One bar per contract and date from the latest delivery, then the largest line number.
SELECT contract_id, symbol, date, open, high, low, close, volume, open_interest, file_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY contract_id, date
                                 ORDER BY delivered_at DESC, file_id DESC, line_no DESC) AS rn
    FROM {{classified_lines}} c WHERE reason IS NULL
) WHERE rn = 1
