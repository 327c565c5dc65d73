SELECT client_id, quarter_date, month_date, product_id, reported_holdings AS holdings,
    is_holdings_backfilled
FROM holdings_variants
WHERE variant = 'as_sent'
