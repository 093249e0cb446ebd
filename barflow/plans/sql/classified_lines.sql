-- Every raw bar line with its parsed values and the first rule it breaks.
WITH spec AS (
    SELECT f.file_id, f.contract_id, c.symbol, f.delivered_at,
           list_transform(string_split(f.header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS names,
           CASE WHEN c.vendor_ticker IS NOT NULL THEN
               ['Date', c.vendor_ticker || '.Default Open', c.vendor_ticker || '.Default High',
                c.vendor_ticker || '.Default Low', c.vendor_ticker || '.Default Close',
                'VOL (' || c.vendor_ticker || ').Volume', 'OpenInterest.Default'] END AS expected
    FROM bar_files f LEFT JOIN contracts c ON c.contract_id = f.contract_id
), checked AS (
    SELECT file_id, contract_id, symbol, delivered_at, names, expected, len(names) AS n_names,
           CASE WHEN expected IS NULL THEN 7
                ELSE len(list_filter(expected, lambda e: NOT list_contains(names, e))) END AS n_missing,
           CASE WHEN expected IS NULL THEN len(names)
                ELSE len(list_filter(names, lambda x: NOT list_contains(expected, x))) END AS n_unknown,
           coalesce(len(list_filter(expected, lambda e: len(list_filter(names, lambda x: x = e)) > 1)), 0) AS n_repeated
    FROM spec
), lines AS (
    SELECT l.file_id, l.line_no, l.line, s.contract_id, s.symbol, s.delivered_at,
           coalesce(s.n_missing = 0 AND s.n_unknown = 0 AND s.n_repeated = 0, false) AS header_ok,
           s.n_names,
           list_transform(string_split(l.line, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS fields,
           list_transform(s.expected, lambda e: list_position(s.names, e)) AS pos
    FROM bar_lines l LEFT JOIN checked s ON s.file_id = l.file_id
), raw AS (
    SELECT *, fields[pos[1]] AS r_date, fields[pos[2]] AS r_open, fields[pos[3]] AS r_high,
           fields[pos[4]] AS r_low, fields[pos[5]] AS r_close, fields[pos[6]] AS r_volume,
           fields[pos[7]] AS r_oi
    FROM lines
), parsed AS (
    SELECT *,
           CASE WHEN regexp_matches(r_date, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$') THEN
               try_cast(printf('%04d-%02d-%02d',
                   CASE WHEN length(regexp_extract(r_date, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$', 3)) = 4
                        THEN CAST(regexp_extract(r_date, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$', 3) AS INTEGER)
                        WHEN CAST(regexp_extract(r_date, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$', 3) AS INTEGER) >= 69
                        THEN 1900 + CAST(regexp_extract(r_date, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$', 3) AS INTEGER)
                        ELSE 2000 + CAST(regexp_extract(r_date, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$', 3) AS INTEGER) END,
                   CAST(regexp_extract(r_date, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$', 1) AS INTEGER),
                   CAST(regexp_extract(r_date, '^(\d{1,2})[/-](\d{1,2})[/-](\d{4}|\d{2})$', 2) AS INTEGER)) AS DATE)
           END AS date,
           CASE WHEN regexp_matches(r_open, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(r_open AS DOUBLE) END AS open,
           CASE WHEN regexp_matches(r_high, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(r_high AS DOUBLE) END AS high,
           CASE WHEN regexp_matches(r_low, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(r_low AS DOUBLE) END AS low,
           CASE WHEN regexp_matches(r_close, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(r_close AS DOUBLE) END AS close,
           CASE WHEN regexp_matches(r_volume, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(r_volume AS DOUBLE) END AS volume,
           CASE WHEN regexp_matches(r_oi, '^[+-]?(\d+\.?\d*|\.\d+)$') THEN CAST(r_oi AS DOUBLE) END AS open_interest
    FROM raw
)
SELECT file_id, line_no, line, contract_id, symbol, delivered_at, date, open, high, low, close, volume, open_interest,
       CASE WHEN NOT header_ok THEN 'bad_header'
            WHEN len(fields) <> n_names THEN 'field_count'
            WHEN date IS NULL THEN 'bad_date'
            WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL
                 OR open_interest IS NULL THEN 'missing' END AS reason
FROM parsed
