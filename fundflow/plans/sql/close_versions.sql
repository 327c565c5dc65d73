SELECT client_id, quarter_date, ticker, month_date, quarter_date AS start_date,
    if(month_date >= cutoff_date, next_quarter_date, NULL) AS end_date
FROM complete_report_months JOIN report_catalog USING (client_id, quarter_date)
