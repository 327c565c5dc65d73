WITH filled AS (
    SELECT product_id, market_date,
        market_date - (row_number() OVER (PARTITION BY product_id ORDER BY market_date))::INT AS run
    FROM nav_table
    WHERE is_nav_backfilled
), gaps AS (
    SELECT product_id, min(market_date) AS first_date, max(market_date) AS last_date,
        count(*)::INT AS n_days
    FROM filled
    GROUP BY product_id, run
    HAVING count(*) >= 5
)
SELECT g.*,
    CASE
        WHEN first_date = first_day AND last_date = last_day THEN 'whole'
        WHEN first_date = first_day THEN 'leading'
        WHEN last_date = last_day THEN 'trailing'
        ELSE 'inner' END AS kind,
    b.net_asset_value AS nav_before, a.net_asset_value AS nav_after
FROM gaps g
CROSS JOIN year_bounds
LEFT JOIN nav_table b ON b.product_id = g.product_id AND b.market_date = first_date - 1
LEFT JOIN nav_table a ON a.product_id = g.product_id AND a.market_date = last_date + 1
