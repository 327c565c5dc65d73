WITH labels(flag, label) AS (
    VALUES (false, 'observed'), (true, 'filled'), (NULL, 'absent')
), summed AS (
    SELECT month_date, h.label AS holdings_source, n.label AS nav_source, e.label AS ratio_source,
        count(*) AS n_rows, sum(coalesce(assets_under_management, 0)) AS aum,
        sum(coalesce(daily_revenue, 0)) AS daily_revenue
    FROM monthly_analytics
    JOIN labels h ON h.flag IS NOT DISTINCT FROM is_holdings_backfilled
    JOIN labels n ON n.flag IS NOT DISTINCT FROM is_nav_backfilled
    JOIN labels e ON e.flag IS NOT DISTINCT FROM is_expense_ratios_backfilled
    GROUP BY ALL
)
SELECT *, aum / nullif(sum(aum) OVER (PARTITION BY month_date), 0) AS aum_share FROM summed
