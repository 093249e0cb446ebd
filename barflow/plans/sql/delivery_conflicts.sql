-- Contract-days delivered with differing values, and the file whose values win.
WITH kept AS (SELECT * FROM {{classified_lines}} c WHERE reason IS NULL),
groups AS (
    SELECT contract_id, date, count(DISTINCT file_id) AS n_files,
           count(DISTINCT (open, high, low, close, volume, open_interest)) AS n_versions,
           arg_max(file_id, (delivered_at, file_id, line_no)) AS winning_file_id
    FROM kept GROUP BY contract_id, date
)
SELECT contract_id, date, n_files, n_versions, winning_file_id FROM groups WHERE n_versions > 1
