WITH compared AS (
    SELECT c.product_id, effective_date, new_bps - old_bps AS change_bps, aum, net_flow,
        date_diff('month', effective_date, month_date) AS step
    FROM (SELECT DISTINCT * FROM fee_changes) c LEFT JOIN product_monthly_summary USING (product_id)
)
SELECT product_id, effective_date, change_bps, max(aum) FILTER (step = -1) AS aum_before,
    sum(net_flow) FILTER (step BETWEEN -3 AND -1) AS flow_before,
    sum(net_flow) FILTER (step BETWEEN 0 AND 2) AS flow_after,
    aum_before * change_bps / 10000 AS annual_revenue_effect
FROM compared
GROUP BY product_id, effective_date, change_bps
