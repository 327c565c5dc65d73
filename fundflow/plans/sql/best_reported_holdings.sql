SELECT client_id, product_id, month_date, quarter_date, holdings, is_holdings_backfilled,
    count(*) OVER versions AS n_versions, end_date IS NULL AS is_current
FROM holdings_table
WHERE month_date IS NOT NULL
WINDOW versions AS (PARTITION BY client_id, product_id, month_date)
QUALIFY quarter_date = max(quarter_date) OVER versions
