SELECT product_id, effective_date,
    product(factor) OVER (PARTITION BY product_id ORDER BY effective_date) AS factor
FROM (SELECT DISTINCT * FROM share_splits)
