SELECT if(grouping(product_id) = 1, 'client', 'product') AS level, client_id, product_id,
    month_date,
    coalesce(sum(net_flow) FILTER (net_flow > 0), 0) AS inflow,
    coalesce(sum(net_flow) FILTER (net_flow < 0), 0) AS outflow,
    sum(net_flow) AS net_flow
FROM monthly_analytics
WHERE net_flow IS NOT NULL
GROUP BY GROUPING SETS ((client_id, product_id, month_date), (client_id, month_date))
