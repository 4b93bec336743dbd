SELECT left(invoice, 1) AS prefix, count(*) AS line_count,
       count(*) FILTER (quantity < 0) AS negative_rows,
       count(*) FILTER (quantity = 0) AS zero_rows,
       count(*) FILTER (quantity > 0) AS positive_rows,
       count(customer_id) AS identified_rows,
       count(*) - count(customer_id) AS anonymous_rows,
       count(*) FILTER (CASE WHEN left(invoice, 1) = 'C' THEN quantity >= 0 ELSE quantity < 0 END)
           AS unexpected_sign_rows
FROM invoice_lines GROUP BY ALL
