SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS market_date
FROM year_bounds
