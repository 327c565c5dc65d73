WITH cumulated AS (
    SELECT *, sum(holding_share) OVER (PARTITION BY product_id, month_date ORDER BY holder_rank)
        AS reached
    FROM ranked_holders
)
SELECT product_id, month_date, count(*) AS n_holders, sum(holding_share * holding_share) AS hhi,
    max(holding_share) AS largest_share,
    (min(holder_rank) FILTER (reached >= 0.8 - 1e-9))::BIGINT AS holders_to_80
FROM cumulated
GROUP BY ALL
