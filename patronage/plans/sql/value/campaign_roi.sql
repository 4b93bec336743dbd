-- uses: campaign_audiences, scenarios
WITH totals AS (
    SELECT strategy, count(customer_id) AS members,
           coalesce(sum(clv_capped) FILTER (is_at_risk), 0) AS at_stake
    FROM unnest(['A_target_everyone', 'B_target_all_at_risk', 'C_target_high_value_at_risk'])
        AS s(strategy)
    LEFT JOIN campaign_audiences USING (strategy)
    GROUP BY ALL
)
SELECT scenario_id, strategy, win_back_rate, cost_per_contact, members AS customers_targeted,
       (members * cost_per_contact)::DECIMAL(38, 4) AS campaign_cost,
       win_back_rate * at_stake AS expected_recovered_value,
       expected_recovered_value - campaign_cost AS expected_net_value,
       CASE WHEN campaign_cost > 0 THEN expected_net_value / campaign_cost END AS roi
FROM scenarios, totals
