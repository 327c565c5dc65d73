-- NaN is told by its text: DuckDB may rule out isnan by Parquet statistics, which ignore NaN.
SELECT product_id, last_modified_date AS date_text,
    CASE WHEN regexp_full_match(last_modified_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        AND last_modified_date NOT LIKE '0000%'
    THEN try_cast(last_modified_date AS DATE) END AS last_modified_date,
    if(expense_ratio::VARCHAR LIKE '%nan', NULL, expense_ratio) AS expense_ratio, received_at
FROM expense_records
