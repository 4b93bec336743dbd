-- uses: rfm_segments, segment_order
SELECT display_order, segment, count(customer_id) AS customers,
       coalesce(sum(monetary), 0) AS revenue,
       100 * customers / (SELECT nullif(count(*), 0) FROM rfm_segments) AS pct_of_customers,
       100 * revenue / (SELECT nullif(sum(monetary), 0) FROM rfm_segments) AS pct_of_revenue
FROM segment_order LEFT JOIN rfm_segments USING (segment)
GROUP BY display_order, segment
