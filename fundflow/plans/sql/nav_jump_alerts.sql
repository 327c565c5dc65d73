WITH steps AS (
    SELECT product_id, market_date, lag(market_date) OVER by_day AS previous_date,
        net_asset_value / lag(net_asset_value) OVER by_day AS raw_ratio,
        adjusted_nav / lag(adjusted_nav) OVER by_day AS adjusted_ratio
    FROM nav_table JOIN split_adjusted_nav USING (product_id, market_date)
    WHERE NOT is_nav_backfilled AND net_asset_value > 0
    WINDOW by_day AS (PARTITION BY product_id ORDER BY market_date)
)
SELECT *, adjusted_ratio BETWEEN 0.7 AND 1.4 AS is_explained
FROM steps
WHERE raw_ratio NOT BETWEEN 0.7 AND 1.4 OR adjusted_ratio NOT BETWEEN 0.7 AND 1.4
