-- uses: rfm_segments, rfm_table, variant_segments
WITH labelled AS (
    SELECT variant, segment, monetary, segment IN ('Champions', 'Loyal Customers') AS core
    FROM (SELECT variant, customer_id, segment FROM variant_segments
          UNION ALL
          SELECT 'baseline', customer_id, segment FROM rfm_segments)
    JOIN rfm_table USING (customer_id)
)
SELECT variant, count(*) FILTER (core) AS core_customers,
       coalesce(sum(monetary) FILTER (core), 0) AS core_revenue,
       coalesce(sum(monetary) FILTER (segment = 'Champions'), 0) AS champions_revenue,
       100 * avg(core::INT) AS core_customer_pct,
       100 * core_revenue / nullif(sum(monetary), 0) AS core_revenue_pct,
       100 * champions_revenue / nullif(sum(monetary), 0) AS champions_revenue_pct
FROM unnest(['baseline', 'quartiles_instead_of_quintiles', 'gross_revenue_instead_of_net',
             'snapshot_plus_7d', 'snapshot_plus_30d', 'monetary_winsorized_99pct']) AS v(variant)
LEFT JOIN labelled USING (variant)
GROUP BY variant
