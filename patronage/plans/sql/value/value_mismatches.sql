-- uses: customer_value, rfm_segments
WITH modelled AS (
    SELECT customer_value.*, r_score
    FROM customer_value JOIN rfm_segments USING (customer_id)
    WHERE clv_coverage = 'full_bgnbd_gammagamma'
), quartiles AS (
    SELECT quantile_cont(monetary::DOUBLE, [0.25, 0.5, 0.75]) AS spent,
           quantile_cont(predicted_clv_final, [0.25, 0.5, 0.75]) AS clv
    FROM modelled
)
SELECT mismatch_group, customer_id, segment, monetary, rfm_score_sum, predicted_clv_final
FROM modelled, quartiles, LATERAL (VALUES
    ('high_historical_declining_recency', monetary > spent[3] AND r_score <= 2),
    ('low_historical_high_predicted', monetary < spent[2] AND predicted_clv_final > clv[3]),
    ('high_rfm_low_clv', rfm_score_sum >= 12 AND predicted_clv_final < clv[1]),
    ('low_rfm_high_clv', rfm_score_sum <= 6 AND predicted_clv_final > clv[3])
) AS tests(mismatch_group, applies)
WHERE applies
