WITH months AS (
    SELECT client_id, last_day(unnest(generate_series(
        date_trunc('month', min(month_date)), max(month_date), INTERVAL 1 MONTH))) AS month_date
    FROM position_steps
    WHERE aum IS NOT NULL
    GROUP BY client_id
)
SELECT client_id, month_date,
    coalesce(sum(old_aum), 0) AS opening_aum,
    coalesce(sum(aum) FILTER (old_aum IS NULL), 0) AS entered_aum,
    coalesce(sum(old_aum) FILTER (aum IS NULL), 0) AS left_aum,
    coalesce(sum(old_aum) FILTER (aum IS NOT NULL), 0) AS kept_aum,
    coalesce(sum((units - old_units) * price), 0) AS net_flow,
    coalesce(sum(old_units * (price - old_price)), 0) AS market_movement,
    coalesce(sum(aum), 0) AS closing_aum
FROM months LEFT JOIN position_steps USING (client_id, month_date)
GROUP BY ALL
