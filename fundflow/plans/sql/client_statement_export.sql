WITH years AS (
    SELECT client_id, product_id, year(month_date)::INT AS statement_year, ticker, product_name,
        map_from_entries(list((month(month_date), assets_under_management))) AS aum
    FROM monthly_analytics JOIN products_table USING (product_id)
    WHERE month_date = last_day(month_date)
    GROUP BY ALL
)
SELECT * EXCLUDE (aum),
    aum[1] AS aum_01, aum[2] AS aum_02, aum[3] AS aum_03, aum[4] AS aum_04,
    aum[5] AS aum_05, aum[6] AS aum_06, aum[7] AS aum_07, aum[8] AS aum_08,
    aum[9] AS aum_09, aum[10] AS aum_10, aum[11] AS aum_11, aum[12] AS aum_12
FROM years
