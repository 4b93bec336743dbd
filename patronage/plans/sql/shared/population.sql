-- uses: customer_value
SELECT *,
       segment IN ('At Risk', 'About To Sleep', 'Hibernating', 'Need Attention') AS is_at_risk,
       CASE WHEN predicted_clv_final > cap THEN cap ELSE predicted_clv_final END AS clv_capped
FROM customer_value, (SELECT quantile_cont(predicted_clv_final, 0.99) AS cap FROM customer_value)
