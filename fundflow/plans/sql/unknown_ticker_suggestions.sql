-- DuckDB counts edits in bytes, so each character outside ASCII is first narrowed to one byte.
WITH unknown AS (
    SELECT ticker, count(*) AS n_rows
    FROM (SELECT upper(replace(ticker, 'ß', 'SS')) AS ticker FROM report_cells)
    ANTI JOIN products_table USING (ticker)
    WHERE ticker IS NOT NULL
    GROUP BY ALL
), nearest AS (
    SELECT u.ticker, product_id, levenshtein(
        regexp_replace(u.ticker, '[^[:ascii:]]', chr(1), 'g'),
        regexp_replace(upper(p.ticker), '[^[:ascii:]]', chr(1), 'g'))::INT AS distance
    FROM unknown u CROSS JOIN products_table p
    WHERE distance <= 2
    QUALIFY distance = min(distance) OVER (PARTITION BY u.ticker)
)
SELECT ticker, n_rows, distance, count(product_id) AS n_candidates, min(product_id) AS product_id
FROM unknown LEFT JOIN nearest USING (ticker)
GROUP BY ALL
