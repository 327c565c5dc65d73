WITH latest AS (
    SELECT client_id, max(quarter_date) FILTER (quarter_date <= received_at) AS last_quarter_date
    FROM report_catalog
    GROUP BY client_id
), valued AS (
    SELECT client_id, max(month_date) AS last_valued_month, arg_max(aum, month_date) AS aum
    FROM client_monthly_aum
    WHERE month_date = last_day(month_date) AND aum IS NOT NULL
    GROUP BY ALL
)
SELECT client_id, last_quarter_date,
    date_diff('quarter', last_quarter_date + 1, max(last_quarter_date) OVER () + 1)::INT
        AS n_quarters_behind,
    last_valued_month, aum
FROM latest LEFT JOIN valued USING (client_id)
QUALIFY n_quarters_behind > 0 OR last_quarter_date IS NULL
