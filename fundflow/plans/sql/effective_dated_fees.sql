WITH earliest AS (
    SELECT product_id, arg_min(old_bps, effective_date) AS first_bps FROM fee_changes GROUP BY ALL
), rated AS (
    SELECT a.*, coalesce(new_bps / 10000, first_bps / 10000, expense_ratio) AS rate,
        CASE
            WHEN new_bps IS NOT NULL THEN 'after_change'
            WHEN first_bps IS NOT NULL THEN 'before_change'
            ELSE 'records' END AS rate_source
    FROM monthly_analytics a
    ASOF LEFT JOIN fee_changes c ON c.product_id = a.product_id AND month_date >= effective_date
    LEFT JOIN earliest f ON f.product_id = a.product_id
    LEFT JOIN expense_table e ON e.product_id = a.product_id AND last_modified_date = month_date
)
SELECT client_id, product_id, month_date, rate AS expense_ratio, rate_source,
    assets_under_management * (rate / 252) AS daily_revenue,
    rated.daily_revenue AS backfilled_daily_revenue
FROM rated
