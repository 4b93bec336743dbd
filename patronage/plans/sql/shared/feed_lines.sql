SELECT DISTINCT * FROM invoice_feed
