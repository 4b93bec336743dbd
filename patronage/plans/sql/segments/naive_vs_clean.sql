-- uses: rfm_segments, naive_rfm
SELECT count(*) AS n_customers_compared, coalesce(sum(naive_monetary), 0) AS total_naive_monetary,
       coalesce(sum(monetary), 0) AS total_correct_monetary,
       total_naive_monetary - total_correct_monetary AS total_revenue_diff,
       100 * total_revenue_diff / nullif(total_correct_monetary, 0) AS total_revenue_diff_pct,
       median(100 * (naive_monetary - monetary) / nullif(monetary, 0))
           AS median_pct_diff_per_customer,
       count(*) FILTER (naive_segment <> segment) AS n_segment_changed,
       100 * avg((naive_segment <> segment)::INT) AS pct_segment_changed
FROM rfm_segments JOIN naive_rfm USING (customer_id)
