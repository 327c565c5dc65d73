WITH marked AS (
    SELECT *, (lag(end_date) OVER versions IS DISTINCT FROM start_date)
        OR (lag(holdings) OVER versions IS DISTINCT FROM holdings)
        OR (lag(is_holdings_backfilled) OVER versions <> is_holdings_backfilled) AS starts_run
    FROM holdings_table
    WHERE month_date IS NOT NULL
    WINDOW versions AS (PARTITION BY client_id, product_id, month_date ORDER BY start_date)
), runs AS (
    SELECT *, count(*) FILTER (starts_run) OVER (
        PARTITION BY client_id, product_id, month_date ORDER BY start_date) AS run
    FROM marked
)
SELECT client_id, product_id, month_date, min(start_date) AS start_date,
    last(end_date ORDER BY start_date) AS end_date, holdings, is_holdings_backfilled,
    count(*) AS n_versions
FROM runs
GROUP BY client_id, product_id, month_date, run, holdings, is_holdings_backfilled
