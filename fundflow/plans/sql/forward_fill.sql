SELECT product_id, market_date,
    coalesce(
        last_value(net_asset_value IGNORE NULLS) OVER (product ORDER BY market_date),
        last_value(net_asset_value IGNORE NULLS) OVER (product ORDER BY market_date DESC)
    ) AS net_asset_value,
    grid.net_asset_value IS NULL AS is_nav_backfilled
FROM align_to_grid grid
WINDOW product AS (PARTITION BY product_id)
