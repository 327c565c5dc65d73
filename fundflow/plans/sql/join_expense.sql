SELECT client_id, a.product_id, month_date, expense_ratio, e.is_expense_ratios_backfilled,
    daily_revenue
FROM monthly_analytics a
LEFT JOIN expense_table e ON e.product_id = a.product_id AND last_modified_date = month_date
