-- uses: customer_value
SELECT clv_coverage, count(customer_id) AS customers,
       coalesce(sum(monetary), 0) AS historical_revenue,
       100 * customers / (SELECT nullif(count(*), 0) FROM customer_value) AS pct_of_customers
FROM unnest(['full_bgnbd_gammagamma', 'approximated_single_purchase', 'no_prediction'])
    AS labels(clv_coverage)
LEFT JOIN customer_value USING (clv_coverage)
GROUP BY clv_coverage
