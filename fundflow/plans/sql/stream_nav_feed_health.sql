WITH received AS (
    SELECT product_id, received_at::DATE AS received_date, d.market_date, net_asset_value
    FROM (SELECT DISTINCT * FROM nav_quotes) q
    LEFT JOIN clean_nav_dates d ON d.date_text = q.market_date
)
SELECT received_date, count(*) AS n_quotes, count(DISTINCT product_id) AS n_products,
    count(*) FILTER (market_date IS NULL) AS n_bad_dates,
    count(*) FILTER (net_asset_value IS NULL OR net_asset_value::VARCHAR LIKE '%nan')
        AS n_empty_values,
    count(*) FILTER (market_date < received_date - 3) AS n_late,
    count(*) FILTER (market_date > received_date) AS n_future
FROM received
GROUP BY ALL
