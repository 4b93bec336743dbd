SELECT invoice, stock_code, description, quantity, invoice_ts, price, customer_id
FROM invoice_lines WHERE price < 0
