WITH cells AS (
    SELECT 'extract_first_year' AS extract_name, * FROM (UNPIVOT (
        SELECT count(*) - count(nullif(nullif(COLUMNS(*), ''), 'nan')) FROM extract_first_year
    ) ON COLUMNS(*))
    UNION ALL
    SELECT 'extract_second_year', * FROM (UNPIVOT (
        SELECT count(*) - count(nullif(nullif(COLUMNS(*), ''), 'nan')) FROM extract_second_year
    ) ON COLUMNS(*))
), required AS (
    SELECT DISTINCT extract_name, true AS wanted,
           unnest(['invoice', 'stock_code', 'description', 'quantity', 'invoice_ts', 'price',
                   'customer_id', 'country']) AS name
    FROM cells
)
SELECT extract_name, name AS column_name, wanted IS NOT NULL AS is_required,
       value IS NOT NULL AS is_present, value AS missing_cells,
       bool_and(value IS NOT NULL) OVER (PARTITION BY extract_name) AS extract_ok
FROM cells FULL JOIN required USING (extract_name, name)
