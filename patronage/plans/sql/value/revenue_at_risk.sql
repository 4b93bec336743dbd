-- uses: population
SELECT coalesce(sum(monetary), 0) AS total_historical_revenue,
       count(*) FILTER (is_at_risk) AS at_risk_population_size,
       100 * avg(is_at_risk::INT) AS at_risk_population_pct,
       coalesce(sum(monetary) FILTER (is_at_risk), 0) AS at_risk_historical_revenue,
       100 * at_risk_historical_revenue / nullif(total_historical_revenue, 0)
           AS at_risk_historical_pct_of_total,
       count(clv_capped) FILTER (is_at_risk) AS at_risk_clv_coverage_n,
       100 * at_risk_clv_coverage_n / nullif(at_risk_population_size, 0)
           AS at_risk_clv_coverage_pct,
       coalesce(sum(predicted_clv_final), 0) AS total_predicted_future_value,
       coalesce(sum(predicted_clv_final) FILTER (is_at_risk), 0) AS revenue_at_risk_raw,
       100 * revenue_at_risk_raw / nullif(total_predicted_future_value, 0)
           AS revenue_at_risk_pct_of_predicted_raw,
       any_value(cap) AS winsorize_cap_99pct,
       coalesce(sum(clv_capped) FILTER (is_at_risk), 0) AS revenue_at_risk_winsorized,
       coalesce(sum(clv_capped), 0) AS total_predicted_winsorized,
       100 * revenue_at_risk_winsorized / nullif(total_predicted_winsorized, 0)
           AS revenue_at_risk_pct_of_predicted_winsorized
FROM population
