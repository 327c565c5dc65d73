WITH held AS (
    SELECT product_id, min(month_date) AS first_month, max(month_date) AS last_month
    FROM position_steps
    WHERE aum IS NOT NULL
    GROUP BY ALL
), rates AS (
    SELECT product_id, last_modified_date AS month_date, expense_ratio / 252 AS rate,
        lag(expense_ratio / 252) OVER (PARTITION BY product_id ORDER BY last_modified_date)
            AS old_rate
    FROM expense_table JOIN held USING (product_id)
    WHERE last_modified_date BETWEEN first_month AND last_month
)
SELECT product_id, month_date,
    coalesce(sum(old_aum * old_rate), 0) AS opening_revenue,
    coalesce(sum((units - old_units) * price * old_rate), 0) AS flow_effect,
    coalesce(sum(old_units * (price - old_price) * old_rate), 0) AS market_effect,
    coalesce(sum(coalesce(aum, -old_aum) * old_rate) FILTER (aum IS NULL OR old_aum IS NULL), 0)
        AS coverage_effect,
    coalesce(sum(aum * (rate - old_rate)), 0) AS fee_effect,
    coalesce(sum(aum * rate), 0) AS closing_revenue
FROM rates LEFT JOIN position_steps USING (product_id, month_date)
WHERE old_rate IS NOT NULL
GROUP BY ALL
