-- uses: campaign_roi, campaign_audiences, calendar
-- uses: later_lines = classify_transactions(ledger: feed_lines)
WITH returners AS (
    SELECT customer_id, sum(line_value) AS spent FROM later_lines, calendar
    WHERE invoice_ts >= snapshot_date AND transaction_type IN ('sale', 'cancellation')
    GROUP BY customer_id HAVING bool_or(transaction_type = 'sale')
), outcomes AS (
    SELECT strategy, count(*) AS targeted, count(spent) AS returned, sum(spent) AS revenue
    FROM campaign_audiences LEFT JOIN returners USING (customer_id)
    WHERE is_at_risk GROUP BY strategy
)
SELECT scenario_id, strategy, win_back_rate, campaign_cost, expected_recovered_value,
       coalesce(targeted, 0) AS at_risk_targeted, coalesce(returned, 0) AS won_back,
       returned / targeted AS observed_rate, coalesce(revenue, 0) AS recovered_revenue,
       recovered_revenue - campaign_cost AS actual_net_value,
       CASE WHEN campaign_cost > 0 THEN actual_net_value / campaign_cost END AS actual_roi
FROM campaign_roi LEFT JOIN outcomes USING (strategy)
