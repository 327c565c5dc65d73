WITH pairs AS (
    SELECT client_id, product_id, month_date, quarter_date,
        lag(quarter_date) OVER versions AS previous_quarter_date,
        lag(holdings) OVER versions AS old_holdings, holdings AS new_holdings
    FROM holdings_table
    WHERE month_date IS NOT NULL AND NOT is_holdings_backfilled
    WINDOW versions AS (PARTITION BY client_id, product_id, month_date ORDER BY quarter_date)
)
SELECT p.*, (new_holdings - old_holdings) * net_asset_value AS aum_effect
FROM pairs p
LEFT JOIN nav_table n ON n.product_id = p.product_id AND market_date = month_date
WHERE old_holdings <> new_holdings
