WITH open_versions AS (
    SELECT client_id, product_id, month_date, holdings AS units
    FROM holdings_variants
    WHERE variant = 'unsplit' AND month_date IS NOT NULL AND end_date IS NULL
    QUALIFY quarter_date = max(quarter_date) OVER (PARTITION BY client_id, product_id, month_date)
), priced AS (
    SELECT v.*, adjusted_nav AS price
    FROM open_versions v
    LEFT JOIN split_adjusted_nav n ON n.product_id = v.product_id AND market_date = month_date
)
SELECT *, units * price AS aum, (units - lag(units) OVER series) * price AS net_flow,
    lag(units) OVER series * (price - lag(price) OVER series) AS market_movement
FROM priced
WINDOW series AS (PARTITION BY client_id, product_id ORDER BY month_date)
