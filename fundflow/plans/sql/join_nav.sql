SELECT h.product_id, month_date, client_id, quarter_date, holdings, is_holdings_backfilled,
    net_asset_value, is_nav_backfilled
FROM current_holdings h
LEFT JOIN nav_table n ON n.product_id = h.product_id AND market_date = month_date
