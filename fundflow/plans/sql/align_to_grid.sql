WITH standing AS (
    SELECT * FROM dated_quotes
    QUALIFY row_number() OVER (
        PARTITION BY product_id, market_date
        ORDER BY received_at DESC, net_asset_value DESC NULLS LAST) = 1
)
SELECT product_id, market_date, net_asset_value
FROM (SELECT DISTINCT product_id FROM nav_quotes)
CROSS JOIN daily_calendar
LEFT JOIN standing USING (product_id, market_date)
