-- By Unicode's rules a sharp s is upper-cased to SS, which DuckDB has to be told.
SELECT sheet, received_at, row_idx, col_idx, upper(replace(ticker, 'ß', 'SS')) AS ticker,
    month_label, month_date, holdings,
    CASE WHEN regexp_full_match(holdings, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast(holdings AS DOUBLE))
    THEN try_cast(holdings AS DOUBLE) END AS units
FROM report_cells LEFT JOIN clean_month_labels USING (month_label)
