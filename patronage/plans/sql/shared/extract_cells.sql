WITH cells AS (
    SELECT *, '2009-2010' AS source_sheet FROM extract_first_year
    UNION ALL BY NAME
    SELECT *, '2010-2011' AS source_sheet FROM extract_second_year
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(quantity, ' *[+-]?[0-9]+(\.0+)? *')
                THEN try_cast(split_part(quantity, '.', 1) AS BIGINT) END AS units,
           CASE WHEN regexp_full_match(customer_id, ' *[+-]?[0-9]+(\.0+)? *')
                THEN try_cast(split_part(customer_id, '.', 1) AS BIGINT) END AS customer,
           CASE WHEN regexp_full_match(price, ' *[+-]?[0-9]+(\.[0-9]+)? *')
                THEN try_cast(price AS DECIMAL(18, 4)) END AS unit_price,
           CASE WHEN regexp_full_match(invoice_ts,
                         ' *\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)? *')
                THEN try_cast(trim(invoice_ts) AS TIMESTAMP) END AS moment
    FROM cells
)
SELECT *, concat_ws(',',
           CASE WHEN coalesce(invoice, '') IN ('', 'nan') THEN 'invoice' END,
           CASE WHEN coalesce(stock_code, '') IN ('', 'nan') THEN 'stock_code' END,
           CASE WHEN units IS NULL THEN 'quantity' END,
           CASE WHEN moment IS NULL THEN 'invoice_ts' END,
           CASE WHEN unit_price IS NULL THEN 'price' END,
           CASE WHEN customer IS NULL AND customer_id NOT IN ('', 'nan') THEN 'customer_id' END
       ) AS faults
FROM typed
