WITH yearly AS (
    SELECT year(month_date)::INT AS revenue_year, client_id, sum(revenue) AS revenue
    FROM client_monthly_revenue
    GROUP BY ALL
)
SELECT *, row_number() OVER ranked AS revenue_rank,
    revenue / nullif(sum(revenue) OVER whole, 0) AS revenue_share,
    sum(revenue) OVER ranked / nullif(sum(revenue) OVER whole, 0) AS cumulative_share
FROM yearly
WINDOW whole AS (PARTITION BY revenue_year),
    ranked AS (PARTITION BY revenue_year ORDER BY round(revenue, 6) DESC, client_id)
