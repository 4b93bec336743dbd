-- uses: classify_transactions
WITH sales AS (
    SELECT line_value, count(*) OVER same AS copies, row_number() OVER same AS copy
    FROM classify_transactions WHERE transaction_type = 'sale'
    WINDOW same AS (PARTITION BY invoice, stock_code, quantity, invoice_ts, price, customer_id)
)
SELECT count(*) AS sale_lines, count(*) FILTER (copies > 1) AS duplicate_lines,
       count(*) FILTER (copy = 1) AS distinct_lines,
       coalesce(sum(line_value), 0) AS revenue_all,
       coalesce(sum(line_value) FILTER (copy = 1), 0) AS revenue_deduplicated,
       revenue_all - revenue_deduplicated AS revenue_diff,
       100 * revenue_diff / nullif(revenue_all, 0) AS revenue_diff_pct
FROM sales
