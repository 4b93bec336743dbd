-- uses: extract_cells
SELECT source_sheet, invoice, stock_code, description, quantity, invoice_ts, price, customer_id,
       country, faults
FROM extract_cells WHERE faults <> ''
