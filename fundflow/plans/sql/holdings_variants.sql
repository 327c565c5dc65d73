-- The holdings rules, applied to the reports as sent, without splits, and with skipped quarters.
WITH reported AS (
    SELECT unnest(['as_sent', 'unsplit', 'completed']) AS variant,
        * EXCLUDE (is_padded), false AS is_added
    FROM complete_report_months
    UNION ALL
    SELECT 'completed', *, true FROM skipped_quarter_months
), report_dates AS (
    SELECT unnest(['as_sent', 'unsplit', 'completed']) AS variant, client_id, quarter_date
    FROM report_catalog
    UNION
    SELECT variant, client_id, quarter_date FROM reported
), chained AS (
    SELECT *, lead(quarter_date) OVER (PARTITION BY variant, client_id ORDER BY quarter_date)
        AS next_date
    FROM report_dates
), scaled AS (
    SELECT variant, client_id, quarter_date, month_date, p.product_id, is_added,
        holdings * if(variant = 'unsplit', 1, coalesce(factor, 1)) AS reported_holdings,
        if(month_date >= quarter_date - INTERVAL 8 MONTH, next_date, NULL) AS end_date,
        holdings = 0 AS is_holdings_backfilled
    FROM reported
    JOIN chained USING (variant, client_id, quarter_date)
    JOIN products_table p USING (ticker)
    ASOF LEFT JOIN split_factors s ON s.product_id = p.product_id AND month_date >= effective_date
), versioned AS (
    SELECT *, CASE
        WHEN NOT is_holdings_backfilled THEN reported_holdings
        WHEN month_date IS NOT NULL THEN lag(reported_holdings) OVER (
            PARTITION BY variant, client_id, product_id, month_date ORDER BY quarter_date)
        END AS versioned_holdings
    FROM scaled
)
SELECT *, quarter_date AS start_date,
    last_value(versioned_holdings IGNORE NULLS) OVER (
        PARTITION BY variant, client_id, product_id
        ORDER BY quarter_date, month_date NULLS LAST) AS holdings
FROM versioned
