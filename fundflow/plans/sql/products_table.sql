WITH pairs AS (
    SELECT product_id, ticker, max(product_name) AS product_name
    FROM fund_products
    WHERE ticker IS NOT NULL
    GROUP BY ALL
)
SELECT * FROM pairs
QUALIFY count(*) OVER (PARTITION BY product_id) = 1 AND count(*) OVER (PARTITION BY ticker) = 1
