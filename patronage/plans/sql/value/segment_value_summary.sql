-- uses: customer_value
SELECT coalesce(segment, 'ALL') AS segment, count(*) AS customers,
       sum(monetary) AS historical_revenue,
       count(*) FILTER (clv_coverage = 'full_bgnbd_gammagamma') AS n_full,
       count(*) FILTER (clv_coverage = 'approximated_single_purchase') AS n_approximated,
       count(*) FILTER (clv_coverage = 'no_prediction') AS n_no_prediction,
       n_full + n_approximated AS clv_coverage_n,
       100 * clv_coverage_n / customers AS clv_coverage_pct,
       avg(predicted_clv_final) AS avg_clv_measured,
       coalesce(sum(predicted_clv_final), 0) AS total_clv_measured,
       count(*) FILTER (prob_alive < 0.5) AS n_low_alive,
       100 * n_low_alive / nullif(clv_coverage_n, 0) AS low_alive_pct
FROM customer_value GROUP BY ROLLUP (customer_value.segment) HAVING customers > 0
