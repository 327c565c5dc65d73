SELECT client_id, month_date, sum(assets_under_management) AS aum, count(*) AS n_products,
    count(*) - count(assets_under_management) AS n_unvalued
FROM monthly_analytics
GROUP BY ALL
