WITH texts AS (
    SELECT market_date AS date_text, count(*) AS n_rows,
        string_split(market_date, if(contains(market_date, '/'), '/', '-')) AS piece
    FROM nav_quotes
    WHERE market_date IS NOT NULL
    GROUP BY market_date
), dated AS (
    SELECT date_text, n_rows,
        CASE WHEN regexp_full_match(piece[1], '[0-9]{1,2}')
            AND regexp_full_match(piece[2], '[0-9]{1,2}')
            AND regexp_full_match(piece[3], '[0-9]{4}')
            AND piece[3] BETWEEN '1678' AND '2261'
        THEN try_cast(if(len(piece) = 3 AND try_cast(piece[1] AS INT) > 12,
            concat_ws('-', piece[3], piece[2], piece[1]),
            concat_ws('-', piece[3], piece[1], piece[2])) AS DATE)
        END AS market_date
    FROM texts
)
SELECT date_text, market_date,
    coalesce(day(market_date) <= 12 AND day(market_date) <> month(market_date), false)
        AS is_ambiguous,
    n_rows
FROM dated
