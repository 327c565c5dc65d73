WITH positions AS (
    SELECT client_id, quarter_date, product_id, arg_max(holdings, month_date) AS holdings
    FROM complete_report_months JOIN products_table USING (ticker)
    WHERE holdings <> 0 AND month_date IS NOT NULL
    GROUP BY ALL
), prices AS (
    SELECT product_id, adjusted_nav
    FROM stream_latest_nav JOIN split_adjusted_nav USING (product_id, market_date)
)
SELECT client_id, quarter_date, count(holdings) AS n_products,
    count(holdings) - count(adjusted_nav) AS n_unpriced, sum(holdings * adjusted_nav) AS aum
FROM (SELECT client_id, max(quarter_date) AS quarter_date FROM report_catalog GROUP BY ALL)
LEFT JOIN positions USING (client_id, quarter_date)
LEFT JOIN prices USING (product_id)
GROUP BY ALL
