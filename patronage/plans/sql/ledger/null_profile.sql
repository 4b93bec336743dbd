SELECT name AS column_name, value AS null_count,
       100 * value / (SELECT count(*) FROM invoice_lines) AS null_pct
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM invoice_lines) ON COLUMNS(*))
WHERE value > 0
