-- uses: classify_transactions
WITH lines AS (
    SELECT *, transaction_type = 'sale' AS sold, transaction_type = 'cancellation' AS cancelled,
           transaction_type = 'free_item' AS given,
           count(country) OVER (PARTITION BY customer_id, country) AS country_lines
    FROM classify_transactions WHERE customer_id IS NOT NULL
)
SELECT customer_id, first(country ORDER BY country_lines DESC, country) AS country,
       min(invoice_ts) FILTER (sold) AS first_purchase_date,
       max(invoice_ts) FILTER (sold) AS last_purchase_date,
       count(DISTINCT invoice) FILTER (sold OR cancelled OR given) AS order_count,
       count(DISTINCT invoice) FILTER (sold) AS sale_order_count,
       count(DISTINCT invoice) FILTER (cancelled) AS cancellation_order_count,
       coalesce(sum(quantity) FILTER (sold OR given), 0)::BIGINT AS item_count,
       coalesce(sum(line_value) FILTER (sold), 0) AS gross_revenue,
       coalesce(-sum(line_value) FILTER (cancelled), 0) AS return_value,
       gross_revenue - return_value AS net_revenue,
       count(DISTINCT date_trunc('month', invoice_ts)) FILTER (sold) AS active_months,
       net_revenue / nullif(sale_order_count, 0) AS average_order_value
FROM lines GROUP BY customer_id HAVING order_count > 0
