SELECT quarter_date, last_day(quarter_date - to_months(back::INT)) AS month_date
FROM (SELECT DISTINCT quarter_date FROM stamp_report)
CROSS JOIN range(13) AS steps(back)
WHERE month_date <= quarter_date
QUALIFY row_number() OVER (PARTITION BY quarter_date ORDER BY back) <= 12
