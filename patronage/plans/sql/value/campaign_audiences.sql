-- uses: population
WITH buyers AS (SELECT customer_id, segment, is_at_risk, clv_capped FROM population)
SELECT 'A_target_everyone' AS strategy, * FROM buyers
UNION ALL
SELECT 'B_target_all_at_risk', * FROM buyers WHERE is_at_risk
UNION ALL
SELECT 'C_target_high_value_at_risk', * FROM buyers
WHERE is_at_risk
  AND clv_capped >= (SELECT quantile_cont(clv_capped, 0.75) FROM buyers WHERE is_at_risk)
