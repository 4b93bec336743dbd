-- uses: classify_transactions, country_groups, rfm_segments
WITH lines AS (
    SELECT strftime(invoice_ts, '%Y-%m') AS m, country_group AS c, segment AS s, customer_id,
           invoice, line_value, transaction_type = 'sale' AS sold
    FROM classify_transactions
    JOIN country_groups USING (customer_id) JOIN rfm_segments USING (customer_id)
    WHERE transaction_type IN ('sale', 'cancellation')
)
SELECT ['invoice_month,country_group,segment', 'invoice_month,country_group',
        'invoice_month,segment', 'invoice_month', 'country_group,segment', 'country_group',
        'segment', 'total'][1 + grouping(m, c, s)] AS grain,
       coalesce(m, 'ALL') AS invoice_month, coalesce(c, 'ALL') AS country_group,
       coalesce(s, 'ALL') AS segment,
       count(DISTINCT customer_id) FILTER (sold) AS active_buyers,
       count(DISTINCT (customer_id, invoice)) FILTER (sold) AS sale_orders,
       coalesce(sum(line_value) FILTER (sold), 0) AS gross_revenue,
       coalesce(-sum(line_value) FILTER (NOT sold), 0) AS return_value,
       sum(line_value) AS net_revenue, net_revenue / nullif(sale_orders, 0) AS average_order_value
FROM lines GROUP BY CUBE (m, c, s) HAVING count(*) > 0
