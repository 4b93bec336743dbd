SELECT * FROM invoice_lines WHERE invoice_ts <= TIMESTAMP '2011-06-30'
