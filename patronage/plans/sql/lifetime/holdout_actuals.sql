-- uses: purchases
SELECT customer_id, count(DISTINCT invoice_ts::DATE) AS frequency_holdout,
       avg(line_value) AS monetary_value_holdout, count(DISTINCT invoice) AS actual_holdout_orders,
       sum(line_value) AS actual_holdout_revenue
FROM purchases
WHERE invoice_ts > TIMESTAMP '2011-06-30' AND invoice_ts <= TIMESTAMP '2011-12-09'
GROUP BY customer_id
