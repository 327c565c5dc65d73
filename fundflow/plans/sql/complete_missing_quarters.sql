SELECT client_id, quarter_date, month_date, product_id, holdings, start_date, end_date,
    is_holdings_backfilled, is_added
FROM holdings_variants
WHERE variant = 'completed'
