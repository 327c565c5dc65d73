SELECT client_id, quarter_date, month_date, product_id, ticker, units
FROM (SELECT * FROM standing_cell_values UNION ALL BY NAME SELECT * FROM missing_month_rows)
JOIN products_table USING (ticker)
