WITH held AS (
    SELECT product_id, count(*) AS n_rows,
        count(*) FILTER (is_holdings_backfilled) AS n_backfilled,
        count(*) FILTER (is_holdings_backfilled AND holdings IS NULL) AS n_still_null,
        count(*) FILTER (is_holdings_backfilled AND holdings = 0) AS n_still_zero
    FROM holdings_table
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN product_id NOT IN (SELECT product_id FROM nav_table) THEN 'absent'
        WHEN product_id IN (SELECT product_id FROM nav_table WHERE net_asset_value IS NULL)
            THEN 'empty'
        ELSE 'ok' END AS nav_status,
    CASE
        WHEN product_id NOT IN (SELECT product_id FROM expense_table) THEN 'absent'
        WHEN product_id IN (SELECT product_id FROM expense_table WHERE expense_ratio IS NULL)
            THEN 'empty'
        ELSE 'ok' END AS expense_status
FROM held
