SELECT a.client_id, a.product_id, a.month_date, d.market_date AS accrual_date,
    holdings * (d.adjusted_nav / m.split_factor) AS assets,
    assets * (expense_ratio / 252) AS revenue
FROM monthly_analytics a
JOIN expense_table e ON e.product_id = a.product_id AND last_modified_date = month_date
JOIN split_adjusted_nav m ON m.product_id = a.product_id AND m.market_date = month_date
JOIN split_adjusted_nav d ON d.product_id = a.product_id AND last_day(d.market_date) = month_date
WHERE daily_revenue IS NOT NULL AND isodow(d.market_date) <= 5
