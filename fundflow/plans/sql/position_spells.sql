WITH held AS (
    SELECT *, year(month_date) * 12 + month(month_date)
        - row_number() OVER (PARTITION BY client_id, product_id ORDER BY month_date) AS run
    FROM best_month_end_holdings
    WHERE holdings > 0
), spells AS (
    SELECT client_id, product_id, min(month_date) AS first_month, max(month_date) AS last_month,
        count(*)::INT AS n_months, max(holdings) AS peak_holdings,
        (count(*) FILTER (is_holdings_backfilled))::INT AS n_backfilled
    FROM held
    GROUP BY client_id, product_id, run
), latest AS (
    SELECT client_id, max(month_date) AS latest_month FROM best_month_end_holdings GROUP BY ALL
)
SELECT s.*,
    CASE
        WHEN last_month = latest_month THEN 'ongoing'
        WHEN n.month_date IS NOT NULL THEN 'closed'
        ELSE 'unreported' END AS ending
FROM spells s
JOIN latest USING (client_id)
LEFT JOIN best_month_end_holdings n ON n.client_id = s.client_id AND n.product_id = s.product_id
    AND n.month_date = last_day(last_month + 1)
