SELECT market_date AS month_date FROM daily_calendar WHERE market_date = last_day(market_date)
