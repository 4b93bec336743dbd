-- uses: segments_as_of, rfm_segments
SELECT customer_id, t1.recency_days, t1.frequency, t1.monetary AS monetary_t1,
       t1.segment AS segment_t1, t2.segment AS segment_t2, t2.monetary AS monetary_t2
FROM segments_as_of AS t1 JOIN rfm_segments AS t2 USING (customer_id)
