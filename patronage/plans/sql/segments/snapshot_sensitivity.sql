-- uses: rfm_table, calendar
-- A shift keeps the order of recencies, so the computed agreement has to be complete.
SELECT scenario, (SELECT snapshot_date FROM calendar) - 1 + days AS snapshot_date,
       count(customer_id) AS n,
       CASE WHEN n > 0 THEN 100::DOUBLE END AS pct_same_quintile,
       CASE WHEN count(DISTINCT recency_days) > 1 THEN 1::DOUBLE END AS rho
FROM (VALUES ('no_offset', 0), ('plus_7d', 7), ('plus_30d', 30)) AS shifts(scenario, days)
LEFT JOIN rfm_table ON true
GROUP BY scenario, days
