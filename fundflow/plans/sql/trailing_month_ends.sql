SELECT client_id, quarter_date, month_date
FROM report_catalog JOIN expected_months USING (quarter_date)
