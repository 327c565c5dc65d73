SELECT product_id, market_date, net_asset_value, lag(market_date) OVER by_day AS previous_date,
    lag(net_asset_value) OVER by_day AS previous_nav
FROM nav_table
WHERE NOT is_nav_backfilled
WINDOW by_day AS (PARTITION BY product_id ORDER BY market_date)
QUALIFY market_date = max(market_date) OVER (PARTITION BY product_id)
