-- uses: merged = classify_transactions(ledger: combined_ledger)
SELECT date_trunc('month', invoice_ts)::DATE AS invoice_month, count(*) AS line_count,
       count(line_id) AS feed_lines, sum(line_value) AS total_value,
       sum(if(transaction_type IN ('sale', 'cancellation'), line_value, 0)) AS net_sales
FROM merged GROUP BY ALL
