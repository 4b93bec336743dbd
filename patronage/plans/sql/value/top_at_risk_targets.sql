-- uses: population
SELECT row_number() OVER (ORDER BY clv_capped DESC, customer_id)::INT AS target_rank, customer_id,
       segment, recency_days, frequency, monetary, clv_capped
FROM population WHERE is_at_risk AND clv_capped IS NOT NULL AND monetary > 0
QUALIFY target_rank <= 10
