WITH earliest AS (
    SELECT product_id, arg_min(old_bps, effective_date) AS first_bps FROM fee_changes GROUP BY ALL
), standing AS (
    SELECT * FROM coerce_iso_dates
    WHERE last_modified_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, last_modified_date
        ORDER BY received_at DESC, expense_ratio DESC NULLS LAST) = 1
)
SELECT e.product_id, last_modified_date, expense_ratio * 10000 AS recorded_bps,
    coalesce(new_bps, first_bps) AS registered_bps
FROM standing e
JOIN earliest USING (product_id)
ASOF LEFT JOIN fee_changes c ON c.product_id = e.product_id AND last_modified_date >= effective_date
WHERE abs(recorded_bps - registered_bps) >= 0.5
