-- uses: extract_cells
SELECT invoice, stock_code, nullif(nullif(description, ''), 'nan') AS description,
       units AS quantity, moment AS invoice_ts, unit_price AS price, customer AS customer_id,
       nullif(nullif(country, ''), 'nan') AS country, source_sheet, order_channel
FROM extract_cells WHERE faults = ''
