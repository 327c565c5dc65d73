WITH standing AS (
    SELECT product_id, last_modified_date AS month_date, expense_ratio FROM coerce_iso_dates
    QUALIFY row_number() OVER (
        PARTITION BY product_id, last_modified_date
        ORDER BY received_at DESC, expense_ratio DESC NULLS LAST) = 1
)
SELECT product_id, month_date AS last_modified_date,
    coalesce(
        last_value(expense_ratio IGNORE NULLS) OVER (product ORDER BY month_date DESC),
        last_value(expense_ratio IGNORE NULLS) OVER (product ORDER BY month_date)
    ) AS expense_ratio,
    standing.expense_ratio IS NULL AS is_expense_ratios_backfilled
FROM (SELECT DISTINCT product_id FROM expense_records)
CROSS JOIN month_end_calendar
LEFT JOIN standing USING (product_id, month_date)
WINDOW product AS (PARTITION BY product_id)
