SELECT * FROM best_reported_holdings WHERE month_date = last_day(month_date)
