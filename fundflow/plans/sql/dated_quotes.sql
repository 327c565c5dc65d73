-- NaN is told by its text: DuckDB may rule out isnan by Parquet statistics, which ignore NaN.
SELECT q.product_id, q.market_date AS date_text, d.market_date,
    if(q.net_asset_value::VARCHAR LIKE '%nan', NULL, q.net_asset_value) AS net_asset_value,
    q.received_at, d.is_ambiguous
FROM nav_quotes q
LEFT JOIN clean_nav_dates d ON d.date_text = q.market_date
