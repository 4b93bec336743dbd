-- uses: clv_validation
WITH ranked AS (
    SELECT unnest(['model_clv', 'baseline_clv', 'perfect']) AS ranking,
           unnest([predicted_clv, baseline_clv, actual_holdout_revenue::DOUBLE]) AS x,
           actual_holdout_revenue AS actual
    FROM clv_validation WHERE predicted_clv IS NOT NULL
), sorted AS (
    SELECT ranking, count(*) AS n, list(x ORDER BY x) AS xs FROM ranked GROUP BY ALL
), points AS (
    SELECT ranking, k * (n - 1) // 10 + 1 AS i,
           xs[i] + k * (n - 1) % 10 / 10 * (xs[least(i + 1, n)] - xs[i]) AS edge
    FROM sorted, range(11) AS steps(k)
), edges AS (
    SELECT ranking, list(DISTINCT edge ORDER BY edge)[2:-2] AS inner_edges FROM points GROUP BY ALL
)
SELECT ranking, len([e FOR e IN inner_edges IF e < x])::INT AS decile, count(*) AS customers,
       sum(actual) AS actual_revenue, count(*) FILTER (actual = 0) AS zero_revenue_customers,
       100 * customers / sum(customers) OVER (PARTITION BY ranking) AS pct_of_customers,
       100 * actual_revenue / nullif(sum(actual_revenue) OVER (PARTITION BY ranking), 0)
           AS pct_of_actual_revenue
FROM ranked JOIN edges USING (ranking)
GROUP BY ranking, decile
