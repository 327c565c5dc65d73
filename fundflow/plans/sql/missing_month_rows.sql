SELECT client_id, quarter_date, ticker, month_date
FROM (SELECT DISTINCT client_id, quarter_date, ticker FROM report_scan WHERE ticker IS NOT NULL)
JOIN missing_months USING (client_id, quarter_date)
