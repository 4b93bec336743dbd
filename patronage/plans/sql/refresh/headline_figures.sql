-- uses: ledger, customer_table, rfm_segments, revenue_at_risk
SELECT *
FROM (SELECT count(*) AS raw_rows,
             100 * avg((customer_id IS NULL)::INT) AS raw_missing_customerid_pct FROM ledger),
     (SELECT count(*) AS customers_total FROM customer_table),
     (SELECT count(*) AS rfm_valid_population, count(DISTINCT segment) AS segments_count,
             count(*) FILTER (segment = 'Champions') AS champions_count FROM rfm_segments),
     (SELECT total_historical_revenue, revenue_at_risk_winsorized FROM revenue_at_risk)
