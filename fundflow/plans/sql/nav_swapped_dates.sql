WITH ambiguous AS (
    SELECT product_id, market_date, received_at::DATE AS received_date,
        try_cast(strftime(market_date, '%Y-%d-%m') AS DATE) AS proposed_date,
        proposed_date <= received_date
            AND (market_date > received_date OR market_date < proposed_date) AS is_suspect
    FROM dated_quotes
    WHERE is_ambiguous
)
SELECT a.product_id, a.market_date, proposed_date, count(*) FILTER (is_suspect) AS n_suspect,
    count(*) FILTER (NOT is_suspect) AS n_other, is_nav_backfilled AS fills_gap
FROM ambiguous a
JOIN nav_table n ON n.product_id = a.product_id AND n.market_date = proposed_date
GROUP BY ALL
HAVING n_suspect > 0
