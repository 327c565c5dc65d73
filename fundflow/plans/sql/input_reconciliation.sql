WITH outcomes(table_name, outcome) AS (
    SELECT 'fund_products', CASE
        WHEN ticker IS NULL THEN 'null_ticker'
        WHEN ticker NOT IN (SELECT ticker FROM products_table) THEN 'ambiguous_ticker' END
    FROM fund_products
    UNION ALL
    SELECT 'nav_quotes', CASE
        WHEN market_date IS NULL THEN 'unreadable_date'
        WHEN rank() OVER (PARTITION BY product_id, market_date
            ORDER BY received_at DESC, net_asset_value DESC NULLS LAST) > 1 THEN 'overruled' END
    FROM dated_quotes
    UNION ALL
    SELECT 'expense_records', CASE
        WHEN last_modified_date IS NULL THEN 'unreadable_date'
        WHEN last_modified_date NOT IN (SELECT * FROM month_end_calendar) THEN 'off_calendar'
        WHEN rank() OVER (PARTITION BY product_id, last_modified_date
            ORDER BY received_at DESC, expense_ratio DESC NULLS LAST) > 1 THEN 'overruled' END
    FROM coerce_iso_dates
    UNION ALL
    SELECT 'report_cells', CASE
        WHEN NOT contains(lower(sheet), 'client') THEN 'not_a_report'
        WHEN sheet NOT IN (SELECT sheet FROM stamp_report) THEN 'bad_sheet_name'
        WHEN client_id IS NULL THEN 'replaced_delivery'
        WHEN ticker IS NULL THEN 'null_ticker'
        WHEN ticker NOT IN (SELECT ticker FROM products_table) THEN 'unknown_ticker'
        WHEN rank() OVER (PARTITION BY sheet, received_at, ticker, month_date
            ORDER BY row_idx DESC, col_idx DESC) > 1 THEN 'overruled_cell' END
    FROM read_cells LEFT JOIN report_catalog USING (sheet, received_at)
)
SELECT table_name, coalesce(outcome, 'accepted') AS outcome, count(*) AS n_rows
FROM outcomes
GROUP BY 1, 2
