WITH texts AS (
    SELECT month_label, count(*) AS n_rows,
        string_split(month_label, if(contains(month_label, '/'), '/', '-')) AS piece
    FROM report_cells
    WHERE month_label IS NOT NULL
    GROUP BY month_label
), dated AS (
    SELECT month_label, n_rows,
        CASE WHEN len(piece) = 3
            AND regexp_full_match(piece[1], '[0-9]{4}')
            AND piece[1] BETWEEN '1678' AND '2261'
            AND regexp_full_match(piece[2], '[0-9]{1,2}')
            AND regexp_full_match(piece[3], '[0-9]{1,2}')
        THEN try_cast(CASE
            WHEN try_cast(piece[2] AS INT) > 12 THEN concat_ws('-', piece[1], piece[3], piece[2])
            WHEN NOT contains(month_label, '/') THEN month_label END AS DATE)
        END AS month_date
    FROM texts
)
SELECT month_label, month_date,
    coalesce(month_date = last_day(month_date), false) AS is_month_end, n_rows
FROM dated
