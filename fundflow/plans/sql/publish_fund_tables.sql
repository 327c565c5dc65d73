WITH published(table_name, product_id, dated, amount, flag) AS (
    SELECT 'nav', * FROM nav_table
    UNION ALL
    SELECT 'expense_ratios', * FROM expense_table
    UNION ALL
    SELECT 'holdings', product_id, month_date, holdings, is_holdings_backfilled FROM holdings_table
    UNION ALL
    SELECT 'monthly_analytics', product_id, month_date, assets_under_management,
        is_holdings_backfilled
    FROM monthly_analytics
)
SELECT table_name, count(product_id) AS n_rows, count(DISTINCT product_id) AS n_products,
    count(*) FILTER (flag) AS n_backfilled, min(dated) AS first_date, max(dated) AS last_date,
    count(product_id) - count(amount) AS n_null_values, sum(amount) AS total_value
FROM (VALUES ('nav'), ('expense_ratios'), ('holdings'), ('monthly_analytics')) AS names(table_name)
LEFT JOIN published USING (table_name)
GROUP BY ALL
