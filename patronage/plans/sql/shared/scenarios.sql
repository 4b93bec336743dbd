SELECT * FROM campaign_scenarios
