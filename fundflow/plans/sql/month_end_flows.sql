SELECT * FROM split_neutral_flows WHERE month_date = last_day(month_date)
