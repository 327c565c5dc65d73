SELECT client_id, quarter_date, ticker, month_date, coalesce(units, 0) AS holdings,
    false AS is_padded
FROM standing_cell_values
UNION ALL
SELECT *, 0, true FROM missing_month_rows
