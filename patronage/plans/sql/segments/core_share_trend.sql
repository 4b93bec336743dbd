-- uses: snapshots = scored(measured: monthly_measures)
WITH quarters AS (
    SELECT date_trunc('quarter', population)::DATE AS quarter_start, count(*) AS customers,
           sum(monetary) AS revenue,
           count(*) FILTER (segment IN ('Champions', 'Loyal Customers')) AS core_customers,
           sum(if(segment IN ('Champions', 'Loyal Customers'), monetary, 0)) AS core_revenue,
           100 * core_revenue / nullif(revenue, 0) AS core_revenue_pct
    FROM snapshots GROUP BY population
    QUALIFY population = max(population) OVER (PARTITION BY quarter_start)
)
SELECT *, core_revenue_pct - lag(core_revenue_pct) OVER (ORDER BY quarter_start) AS change_pts
FROM quarters
