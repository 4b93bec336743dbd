-- uses: histories_today, scores = clv_scores(calibration_holdout: histories_today)
SELECT histories_today.*, prob_alive, predicted_purchases, predicted_clv
FROM histories_today JOIN scores USING (customer_id)
