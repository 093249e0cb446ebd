-- Files whose header does not map cleanly onto the seven canonical columns.
WITH spec AS (
    SELECT f.file_id, f.contract_id,
           list_transform(string_split(f.header, ','), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS names,
           CASE WHEN c.vendor_ticker IS NOT NULL THEN
               ['Date', c.vendor_ticker || '.Default Open', c.vendor_ticker || '.Default High',
                c.vendor_ticker || '.Default Low', c.vendor_ticker || '.Default Close',
                'VOL (' || c.vendor_ticker || ').Volume', 'OpenInterest.Default'] END AS expected
    FROM bar_files f LEFT JOIN contracts c ON c.contract_id = f.contract_id
), checked AS (
    SELECT file_id, contract_id,
           CAST(CASE WHEN expected IS NULL THEN 7
                ELSE len(list_filter(expected, lambda e: NOT list_contains(names, e))) END AS INTEGER) AS n_missing,
           CAST(CASE WHEN expected IS NULL THEN len(names)
                ELSE len(list_filter(names, lambda x: NOT list_contains(expected, x))) END AS INTEGER) AS n_unknown,
           CAST(coalesce(len(list_filter(expected, lambda e: len(list_filter(names, lambda x: x = e)) > 1)), 0) AS INTEGER) AS n_repeated
    FROM spec
)
SELECT * FROM checked WHERE n_missing > 0 OR n_unknown > 0 OR n_repeated > 0
