SELECT sheet, received_at, client_id, quarter_date, count(*)::INT AS n_missing,
    string_agg(month_date::VARCHAR, ',' ORDER BY month_date) AS missing_months,
    bool_and(r.n_missing IS NULL) AS is_resolved
FROM delivery_missing_months LEFT JOIN missing_month_report r USING (client_id, quarter_date)
GROUP BY ALL
