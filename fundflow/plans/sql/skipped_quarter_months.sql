WITH skipped AS (
    SELECT client_id, quarter_date AS earlier_date,
        last_day(unnest(range(
            date_trunc('quarter', quarter_date) + INTERVAL 5 MONTH,
            date_trunc('quarter', next_quarter_date)::TIMESTAMP,
            INTERVAL 3 MONTH))) AS quarter_date
    FROM report_catalog
)
SELECT DISTINCT s.client_id, s.quarter_date, m.ticker,
    last_day(s.quarter_date - to_months(back::INT)) AS month_date, 0::DOUBLE AS holdings
FROM skipped s
JOIN complete_report_months m ON m.client_id = s.client_id AND m.quarter_date = s.earlier_date
CROSS JOIN range(12) AS steps(back)
