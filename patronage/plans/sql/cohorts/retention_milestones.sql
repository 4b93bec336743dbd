-- uses: retention_matrix
SELECT month_offset, count(retention_pct) AS n_cohorts, avg(retention_pct) AS mean_pct,
       median(retention_pct) AS median_pct
FROM unnest([1, 3, 6, 12]) AS milestones(month_offset)
LEFT JOIN retention_matrix USING (month_offset)
GROUP BY ALL
