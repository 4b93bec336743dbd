-- uses: snapshots = scored(measured: monthly_measures)
SELECT now.population AS snapshot_month, coalesce(was.segment, 'Not Yet Buyer') AS from_segment,
       now.segment AS to_segment, count(*) AS customers, sum(now.monetary) AS revenue
FROM snapshots AS now
LEFT JOIN snapshots AS was
       ON was.customer_id = now.customer_id AND was.population + INTERVAL 1 MONTH = now.population
GROUP BY ALL
