WITH named AS (
    SELECT sheet, received_at, month_date
    FROM report_cells JOIN clean_month_labels USING (month_label)
)
SELECT * FROM stamp_report
JOIN expected_months USING (quarter_date)
ANTI JOIN named USING (sheet, received_at, month_date)
