-- uses: clv_scores, purchases
SELECT customer_id, predicted_purchases, predicted_clv, baseline_clv,
       count(DISTINCT invoice) AS actual_holdout_orders,
       coalesce(sum(line_value), 0) AS actual_holdout_revenue
FROM clv_scores
LEFT JOIN (SELECT * FROM purchases
           WHERE invoice_ts > TIMESTAMP '2011-06-30' AND invoice_ts <= TIMESTAMP '2011-12-09')
    USING (customer_id)
GROUP BY ALL
