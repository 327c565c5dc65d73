WITH monthly AS (
    SELECT client_id, month_date, sum(net_flow) AS flow
    FROM split_neutral_flows
    GROUP BY ALL
    HAVING flow <> 0
), lengths AS (
    SELECT client_id, sqrt(sum(flow * flow)) AS length FROM monthly GROUP BY ALL
), dots AS (
    SELECT a.client_id, b.client_id AS peer_id, sum(a.flow * b.flow) AS dot
    FROM monthly a JOIN monthly b USING (month_date)
    GROUP BY ALL
)
SELECT a.client_id, b.client_id AS peer_id, coalesce(dot, 0) / (a.length * b.length) AS cosine
FROM lengths a
JOIN lengths b ON a.client_id <> b.client_id
LEFT JOIN dots d ON d.client_id = a.client_id AND d.peer_id = b.client_id
