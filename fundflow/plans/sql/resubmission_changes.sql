WITH resent AS (
    SELECT *, row_number() OVER (report ORDER BY received_at, sheet)::INT AS sent_as,
        count(*) OVER report AS n_sent
    FROM stamp_report
    WINDOW report AS (PARTITION BY client_id, quarter_date)
), figures AS (
    SELECT client_id, quarter_date, ticker, month_date, sent_as, n_sent, units
    FROM read_cells JOIN resent USING (sheet, received_at)
    WHERE ticker IS NOT NULL AND month_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sheet, received_at, ticker, month_date ORDER BY row_idx DESC, col_idx DESC) = 1
)
SELECT client_id, quarter_date, delivery_no, ticker, month_date,
    CASE
        WHEN o.sent_as IS NULL THEN 'added'
        WHEN n.sent_as IS NULL THEN 'removed'
        WHEN o.units IS DISTINCT FROM n.units THEN 'changed' END AS change_type,
    o.units AS old_units, n.units AS new_units
FROM (SELECT *, sent_as + 1 AS delivery_no FROM figures WHERE sent_as < n_sent) o
FULL JOIN (SELECT *, sent_as AS delivery_no FROM figures WHERE sent_as > 1) n
    USING (client_id, quarter_date, delivery_no, ticker, month_date)
WHERE change_type IS NOT NULL
