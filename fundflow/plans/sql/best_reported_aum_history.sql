SELECT client_id, month_date, sum(holdings * net_asset_value) AS aum,
    count(b.product_id) AS n_products, count(*) FILTER (NOT is_current) AS n_recovered,
    max(quarter_date) AS latest_quarter_date
FROM (SELECT DISTINCT client_id FROM best_month_end_holdings)
CROSS JOIN month_end_calendar
LEFT JOIN best_month_end_holdings b USING (client_id, month_date)
LEFT JOIN nav_table n ON n.product_id = b.product_id AND market_date = month_date
GROUP BY ALL
