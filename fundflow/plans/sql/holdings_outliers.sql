WITH medians AS (
    SELECT client_id, quarter_date, ticker, median(holdings) AS median_holdings
    FROM complete_report_months
    WHERE month_date IS NOT NULL AND holdings > 0
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT client_id, quarter_date, ticker, month_date, holdings, median_holdings,
    CASE
        WHEN holdings < 0 THEN 'negative'
        WHEN holdings > 20 * median_holdings THEN 'too_high'
        WHEN holdings > 0 AND 20 * holdings < median_holdings THEN 'too_low' END AS reason
FROM complete_report_months LEFT JOIN medians USING (client_id, quarter_date, ticker)
WHERE month_date IS NOT NULL AND reason IS NOT NULL
