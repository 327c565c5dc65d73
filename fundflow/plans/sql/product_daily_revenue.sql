WITH daily AS (
    SELECT product_id, accrual_date, sum(assets) AS assets, sum(revenue) AS revenue
    FROM daily_accruals
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (PARTITION BY product_id, year(accrual_date) ORDER BY accrual_date)
    AS revenue_ytd
FROM daily
