WITH monthly AS (
    SELECT client_id, month_date, sum(revenue) AS revenue, count(DISTINCT product_id) AS n_products
    FROM daily_accruals
    GROUP BY ALL
)
SELECT *, revenue / nullif(sum(revenue) OVER (PARTITION BY month_date), 0) AS revenue_share
FROM monthly
