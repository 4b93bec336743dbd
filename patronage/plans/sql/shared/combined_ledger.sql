-- uses: feed_lines
SELECT * FROM invoice_lines
UNION ALL BY NAME
SELECT * FROM feed_lines
