WITH monthly AS (
    SELECT product_id, month_date, count(*) FILTER (units > 0) AS n_holders,
        sum(coalesce(aum, 0)) AS aum, sum(coalesce(net_flow, 0)) AS net_flow,
        sum(coalesce(market_movement, 0)) AS market_movement
    FROM month_end_flows
    GROUP BY ALL
)
SELECT m.*,
    (SELECT sum(t.net_flow) FROM monthly t
        WHERE t.product_id = m.product_id
            AND date_diff('month', t.month_date, m.month_date) BETWEEN 0 AND 11) AS net_flow_12m,
    if(p.aum > 0, m.net_flow / p.aum, NULL) AS organic_growth,
    m.aum / nullif(sum(m.aum) OVER (PARTITION BY m.month_date), 0) AS aum_share
FROM monthly m
LEFT JOIN monthly p
    ON p.product_id = m.product_id AND p.month_date = last_day(m.month_date - INTERVAL 1 MONTH)
