SELECT client_id, quarter_date, month_date, product_id, holdings, start_date, end_date,
    is_holdings_backfilled
FROM holdings_variants
WHERE variant = 'as_sent'
