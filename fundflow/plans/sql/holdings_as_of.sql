SELECT client_id, product_id, month_date, quarter_date, holdings, is_holdings_backfilled
FROM holdings_table
WHERE month_date IS NOT NULL
    AND start_date <= DATE '2024-11-15' AND (end_date IS NULL OR end_date > DATE '2024-11-15')
QUALIFY quarter_date = max(quarter_date) OVER (PARTITION BY client_id, product_id, month_date)
