-- uses: kpi_overview, segment_revenue, retention_milestones, country_summary, revenue_at_risk
-- uses: rfm_describe, top_at_risk_targets, campaign = campaign_roi(scenarios: headline_scenario)
SELECT 'overview' AS section, 'ALL' AS item, measure, figure
FROM (SELECT COLUMNS(*)::DOUBLE FROM kpi_overview)
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'revenue_at_risk', 'ALL', measure, figure
FROM (SELECT COLUMNS(*)::DOUBLE FROM revenue_at_risk)
UNPIVOT INCLUDE NULLS (figure FOR measure IN (COLUMNS(*)))
UNION ALL
SELECT 'segments', segment, measure, figure
FROM segment_revenue UNPIVOT (figure FOR measure IN (customers, revenue))
UNION ALL
SELECT 'cohort_milestones', 'M' || month_offset, measure, figure
FROM retention_milestones UNPIVOT INCLUDE NULLS (figure FOR measure IN (mean_pct, n_cohorts))
UNION ALL
SELECT 'country', country_group, measure, figure
FROM country_summary UNPIVOT (figure FOR measure IN (customers, total_revenue, avg_recency_days))
UNION ALL
SELECT 'retention_simulation', strategy, measure, figure
FROM campaign UNPIVOT INCLUDE NULLS (figure FOR measure IN (
    customers_targeted, campaign_cost, win_back_rate, expected_recovered_value,
    expected_net_value, roi))
UNION ALL
SELECT if(segment = 'ALL', 'rfm_stats', 'rfm_stats_by_segment'),
       if(segment = 'ALL', metric, segment || '/' || metric), measure, figure
FROM rfm_describe
UNPIVOT INCLUDE NULLS (figure FOR measure IN (n, mean, std, minimum, p25, p50, p75, maximum))
UNION ALL
SELECT 'top_at_risk_targets', target_rank::VARCHAR, measure, figure
FROM top_at_risk_targets
UNPIVOT (figure FOR measure IN (recency_days, frequency, monetary, clv_capped))
