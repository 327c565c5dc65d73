SELECT client_id, quarter_date, count(*)::INT AS n_missing,
    string_agg(month_date::VARCHAR, ',' ORDER BY month_date) AS missing_months
FROM missing_months
GROUP BY ALL
