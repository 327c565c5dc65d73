-- Each valued position next to the same position one month end earlier.
WITH valued AS (
    SELECT client_id, product_id, month_date, units, price, aum
    FROM month_end_flows
    WHERE aum IS NOT NULL
), earlier AS (
    SELECT client_id, product_id, last_day(month_date + 1) AS month_date, units AS old_units,
        price AS old_price, aum AS old_aum
    FROM valued
)
SELECT * FROM valued FULL JOIN earlier USING (client_id, product_id, month_date)
