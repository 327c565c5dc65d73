-- By Unicode's rules a dotted capital I keeps its dot as a mark, which DuckDB has to be told.
SELECT DISTINCT sheet, received_at,
    lower(replace(split_part(sheet, '_', 1), 'İ', 'i' || chr(775))) AS client_id,
    try_cast(split_part(sheet, '_', 2) AS DATE) AS quarter_date
FROM report_cells
WHERE contains(lower(sheet), 'client')
    AND regexp_full_match(split_part(sheet, '_', 2), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
    AND year(try_cast(split_part(sheet, '_', 2) AS DATE)) > 0
