WITH cells AS (
    SELECT DISTINCT * FROM report_scan
), findings(check_name, sheet, detail) AS (
    SELECT 'bad_sheet_name', sheet, ''
    FROM (SELECT DISTINCT * FROM report_cells) ANTI JOIN stamp_report USING (sheet)
    WHERE contains(lower(sheet), 'client')
    UNION ALL
    SELECT 'bad_month_label', sheet, month_label FROM cells WHERE month_date IS NULL
    UNION ALL
    SELECT 'unexpected_month', sheet, month_label
    FROM cells ANTI JOIN expected_months USING (quarter_date, month_date)
    WHERE month_date IS NOT NULL
    UNION ALL
    SELECT 'unknown_ticker', sheet, ticker FROM cells ANTI JOIN products_table USING (ticker)
    UNION ALL
    SELECT 'duplicate_cell', sheet, ticker
    FROM cells
    WHERE ticker IS NOT NULL AND month_date IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY sheet, ticker, month_date) > 1
    UNION ALL
    SELECT 'non_numeric_cell', sheet, holdings
    FROM cells
    WHERE units IS NULL AND NOT regexp_full_match(holdings, ' *')
)
SELECT check_name, sheet, coalesce(detail, '') AS detail, count(*) AS n_cells
FROM findings
GROUP BY 1, 2, 3
