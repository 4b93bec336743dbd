-- uses: rfm_segments, clv_scores
SELECT customer_id, segment, recency_days, frequency, monetary, rfm_score_sum, prob_alive,
       predicted_purchases,
       CASE WHEN predicted_clv IS NOT NULL THEN 'full_bgnbd_gammagamma'
            WHEN prob_alive IS NOT NULL THEN 'approximated_single_purchase'
            ELSE 'no_prediction' END AS clv_coverage,
       coalesce(predicted_clv, 0 * predicted_purchases) AS predicted_clv_final
FROM rfm_segments LEFT JOIN clv_scores USING (customer_id)
