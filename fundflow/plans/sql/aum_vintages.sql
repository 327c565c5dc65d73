WITH versions AS (
    SELECT * FROM holdings_table WHERE month_date = last_day(month_date)
), vintages AS (
    SELECT DISTINCT last_day(date_trunc('quarter', quarter_date) + INTERVAL 2 MONTH) AS vintage_date
    FROM versions
), positions AS (
    SELECT vintage_date, client_id, product_id, month_date, holdings
    FROM versions JOIN vintages ON quarter_date <= vintage_date
    QUALIFY quarter_date = max(quarter_date) OVER (
        PARTITION BY vintage_date, client_id, product_id, month_date)
), revised AS (
    SELECT *, holdings - lag(holdings) OVER (
        PARTITION BY client_id, product_id, month_date ORDER BY vintage_date) AS revision
    FROM positions
)
SELECT vintage_date, month_date, count(*) AS n_positions,
    coalesce(sum(holdings * net_asset_value), 0) AS aum,
    coalesce(sum(revision * net_asset_value), 0) AS restated_aum
FROM revised r
LEFT JOIN nav_table n ON n.product_id = r.product_id AND market_date = month_date
GROUP BY ALL
