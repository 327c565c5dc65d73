WITH sourced AS (
    SELECT *, coalesce(
        min(market_date) FILTER (NOT is_nav_backfilled) OVER (product ORDER BY market_date DESC),
        max(market_date) FILTER (NOT is_nav_backfilled) OVER (product ORDER BY market_date)
    ) AS quote_date
    FROM nav_table
    WINDOW product AS (PARTITION BY product_id)
)
SELECT n.product_id, market_date, coalesce(today.factor, 1) AS split_factor, quote_date,
    net_asset_value * coalesce(quoted.factor, 1) AS adjusted_nav
FROM sourced n
ASOF LEFT JOIN split_factors today
    ON today.product_id = n.product_id AND market_date >= today.effective_date
ASOF LEFT JOIN split_factors quoted
    ON quoted.product_id = n.product_id AND quote_date >= quoted.effective_date
