SELECT product_id, month_date,
    (row_number() OVER (holders ORDER BY holdings DESC, client_id))::INT AS holder_rank,
    client_id, holdings, holdings / sum(holdings) OVER holders AS holding_share
FROM best_month_end_holdings
WHERE holdings > 0
WINDOW holders AS (PARTITION BY product_id, month_date)
