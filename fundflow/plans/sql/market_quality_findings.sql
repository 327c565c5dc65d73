WITH observations AS (
    SELECT 'nav' AS source, product_id, date_text, market_date AS dated,
        net_asset_value IS NULL OR net_asset_value <= 0 AS is_bad
    FROM dated_quotes
    UNION ALL
    SELECT 'expense', product_id, date_text, last_modified_date,
        expense_ratio IS NULL OR expense_ratio NOT BETWEEN 0 AND 0.05
    FROM coerce_iso_dates
), findings(source, check_name, product_id, detail) AS (
    SELECT source, 'unknown_product', product_id, ''
    FROM observations ANTI JOIN products_table USING (product_id)
    UNION ALL
    SELECT source, 'bad_date', product_id, coalesce(date_text, '')
    FROM observations WHERE dated IS NULL
    UNION ALL
    SELECT source, 'duplicate_key', product_id, dated::VARCHAR
    FROM observations WHERE dated IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY source, product_id, dated) > 1
    UNION ALL
    SELECT source, 'bad_value', product_id, dated::VARCHAR
    FROM observations WHERE dated IS NOT NULL AND is_bad
    UNION ALL
    SELECT source, 'off_calendar', product_id, dated::VARCHAR
    FROM observations ANTI JOIN month_end_calendar ON dated = month_date
    WHERE dated IS NOT NULL AND source = 'expense'
)
SELECT *, count(*) AS n_rows FROM findings GROUP BY ALL
