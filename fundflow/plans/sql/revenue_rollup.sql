WITH periods AS (
    SELECT *, unnest([
        concat(year(accrual_date), '-Q', quarter(accrual_date)), year(accrual_date)::VARCHAR, 'all'
    ]) AS period
    FROM product_daily_revenue
)
SELECT if(grouping(product_id) = 1, 'total', 'product') AS level, period, product_id,
    sum(revenue) AS revenue, count(DISTINCT product_id) AS n_products,
    10000 * 252 * sum(revenue) / nullif(sum(assets), 0) AS average_fee_bps
FROM periods
GROUP BY GROUPING SETS ((period, product_id), (period))
