-- uses: classify_transactions
SELECT transaction_type, count(*) AS line_count,
       100 * count(*) / sum(count(*)) OVER () AS pct_of_lines,
       count(DISTINCT invoice) AS unique_invoices, count(DISTINCT customer_id) AS unique_customers,
       sum(quantity)::BIGINT AS total_quantity, sum(line_value) AS total_value
FROM classify_transactions GROUP BY transaction_type
