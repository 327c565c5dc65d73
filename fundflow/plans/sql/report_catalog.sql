WITH standing AS (
    SELECT client_id, quarter_date, sheet, received_at, count(*) OVER report AS n_deliveries
    FROM stamp_report
    WINDOW report AS (PARTITION BY client_id, quarter_date)
    QUALIFY row_number() OVER (report ORDER BY received_at DESC, sheet DESC) = 1
)
SELECT *, (row_number() OVER by_date)::INT AS report_no,
    lead(quarter_date) OVER by_date AS next_quarter_date,
    (quarter_date - INTERVAL 8 MONTH)::DATE AS cutoff_date
FROM standing
WINDOW by_date AS (PARTITION BY client_id ORDER BY quarter_date)
