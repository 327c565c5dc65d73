WITH quotes AS (
    SELECT product_id, market_date, adjusted_nav / lag(adjusted_nav) OVER by_day AS factor,
        adjusted_nav / max(adjusted_nav) OVER by_day AS to_peak
    FROM split_adjusted_nav
    WHERE quote_date = market_date AND adjusted_nav > 0
    WINDOW by_day AS (PARTITION BY product_id ORDER BY market_date)
)
SELECT product_id, year(market_date)::INT AS nav_year, count(*) AS n_quotes,
    coalesce(product(factor), 1) AS growth, stddev_samp(ln(factor)) AS volatility,
    min(to_peak) AS lowest_to_peak
FROM quotes
GROUP BY ALL
