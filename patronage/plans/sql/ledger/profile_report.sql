WITH lines AS (
    SELECT *,
           count(*) OVER (PARTITION BY invoice, stock_code, quantity, invoice_ts, price,
                          customer_id) AS same_key,
           count(*) OVER (PARTITION BY invoice, stock_code, quantity, invoice_ts, price,
                          customer_id, description, country, source_sheet) AS same_line
    FROM invoice_lines
)
SELECT count(*) AS row_count, 9 AS column_count,
       min(invoice_ts) AS first_ts, max(invoice_ts) AS last_ts,
       date_sub('day', first_ts, last_ts)::INT AS span_days, span_days / 365.25 AS span_years,
       count(DISTINCT invoice) AS invoices, count(DISTINCT customer_id) AS customers,
       count(DISTINCT stock_code) AS stock_codes, count(DISTINCT country) AS countries,
       count(*) FILTER (same_line > 1) AS duplicate_rows,
       100 * avg((same_line > 1)::INT) AS duplicate_pct,
       count(*) FILTER (same_key > 1) AS key_duplicate_rows,
       100 * avg((same_key > 1)::INT) AS key_duplicate_pct,
       count(*) FILTER (quantity < 0) AS negative_quantity_rows,
       100 * avg((quantity < 0)::INT) AS negative_quantity_pct,
       count(*) FILTER (quantity = 0) AS zero_quantity_rows,
       100 * avg((quantity = 0)::INT) AS zero_quantity_pct,
       count(*) FILTER (quantity > 0) AS positive_quantity_rows,
       100 * avg((quantity > 0)::INT) AS positive_quantity_pct,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       count(*) FILTER (price < 0) AS negative_price_rows,
       100 * avg((price < 0)::INT) AS negative_price_pct,
       count(*) FILTER (price = 0) AS zero_price_rows,
       100 * avg((price = 0)::INT) AS zero_price_pct,
       count(*) FILTER (price > 0) AS positive_price_rows,
       100 * avg((price > 0)::INT) AS positive_price_pct,
       min(price) AS min_price, max(price) AS max_price,
       count(*) FILTER (NOT regexp_full_match(stock_code, '[0-9]{5}[A-Za-z]?'))
           AS nonstandard_code_rows,
       100 * nonstandard_code_rows / nullif(row_count, 0) AS nonstandard_code_pct
FROM lines
