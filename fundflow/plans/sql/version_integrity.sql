WITH months AS (
    SELECT client_id, product_id, month_date, count(*) - count(end_date) AS n_open,
        count(*) AS n_versions, max(quarter_date) AS last_quarter_date, max(end_date) AS closed_on
    FROM holdings_table
    WHERE month_date IS NOT NULL
    GROUP BY ALL
)
SELECT m.* EXCLUDE (closed_on),
    CASE
        WHEN n_open > 1 THEN 'overlap'
        WHEN e.month_date IS NOT NULL THEN 'dropped'
        ELSE 'not_covered' END AS cause
FROM months m
LEFT JOIN expected_months e ON e.quarter_date = closed_on AND e.month_date = m.month_date
WHERE n_open <> 1
