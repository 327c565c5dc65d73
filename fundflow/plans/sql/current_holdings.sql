SELECT client_id, product_id, month_date, quarter_date, holdings, is_holdings_backfilled
FROM holdings_table
WHERE month_date IS NOT NULL AND end_date IS NULL
QUALIFY quarter_date = max(quarter_date) OVER (PARTITION BY client_id, product_id, month_date)
