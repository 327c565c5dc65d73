SELECT client_id, quarter_date, month_date, product_id, holdings,
    holdings = 0 AS is_holdings_backfilled
FROM complete_report_months JOIN products_table USING (ticker)
