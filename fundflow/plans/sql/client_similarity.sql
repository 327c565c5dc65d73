WITH monthly AS (
    SELECT client_id, month_date, coalesce(sum(net_flow), 0) AS flow
    FROM monthly_analytics
    GROUP BY ALL
), target AS (
    SELECT month_date, flow AS wanted FROM monthly WHERE client_id = 'client1'
), cosines AS (
    SELECT client_id, sum(flow * coalesce(wanted, 0))
        / nullif(sqrt(sum(flow * flow)) * (SELECT sqrt(sum(wanted * wanted)) FROM target), 0)
        AS cosine
    FROM monthly LEFT JOIN target USING (month_date)
    WHERE client_id <> 'client1'
    GROUP BY client_id
)
SELECT *, row_number() OVER (ORDER BY round(cosine, 9) DESC NULLS LAST, client_id)
    AS similarity_rank
FROM cosines
