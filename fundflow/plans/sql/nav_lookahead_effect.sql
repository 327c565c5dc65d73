WITH borrowed AS (
    SELECT a.product_id, month_date, sum(holdings) AS holdings, sum(assets_under_management) AS aum,
        quote_date AS next_quote_date, split_factor
    FROM monthly_analytics a
    JOIN split_adjusted_nav n ON n.product_id = a.product_id AND market_date = month_date
    WHERE assets_under_management IS NOT NULL AND quote_date > month_date
    GROUP BY ALL
), quoted AS (
    SELECT * FROM split_adjusted_nav WHERE quote_date = market_date
)
SELECT b.* EXCLUDE (split_factor), q.market_date AS last_quote_date,
    adjusted_nav / b.split_factor AS last_known_nav, holdings * last_known_nav AS last_known_aum
FROM borrowed b
ASOF LEFT JOIN quoted q ON q.product_id = b.product_id AND month_date > q.market_date
