SELECT client_id, year(month_date)::INT AS return_year, count(*)::INT AS n_months,
    product(factor) AS growth, min(factor) AS worst_factor, max(factor) AS best_factor
FROM (SELECT *, 1 + market_movement / kept_aum AS factor FROM aum_bridge WHERE kept_aum > 0)
GROUP BY ALL
