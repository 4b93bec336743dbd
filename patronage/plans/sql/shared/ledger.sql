SELECT * FROM invoice_lines
