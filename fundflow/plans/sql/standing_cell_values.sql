SELECT client_id, quarter_date, ticker, month_date, units
FROM report_scan
WHERE ticker IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_id, quarter_date, ticker, month_date
    ORDER BY row_idx DESC, col_idx DESC) = 1
