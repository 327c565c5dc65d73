WITH switches AS (
    SELECT client_id, first(product_id ORDER BY net_flow, product_id) AS from_product_id,
        first(product_id ORDER BY net_flow DESC, product_id) AS to_product_id,
        least(-min(net_flow), max(net_flow)) AS amount
    FROM month_end_flows
    WHERE net_flow IS NOT NULL
    GROUP BY client_id, month_date
    HAVING min(net_flow) < 0 AND max(net_flow) > 0
)
SELECT from_product_id, to_product_id, count(*) AS n_switches,
    count(DISTINCT client_id) AS n_clients, sum(amount) AS amount
FROM switches
GROUP BY ALL
