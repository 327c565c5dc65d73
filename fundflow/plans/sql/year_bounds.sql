SELECT make_date(year(min(market_date)), 1, 1) AS first_day,
    make_date(year(max(market_date)), 12, 31) AS last_day
FROM clean_nav_dates
