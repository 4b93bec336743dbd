-- uses: segment_migration
SELECT segment_t1, segment_t2, count(customer_id) AS customers,
       coalesce(sum(monetary_t2), 0) AS revenue,
       100 * customers / sum(customers) OVER (PARTITION BY segment_t1) AS pct_of_from,
       100 * customers / sum(customers) OVER () AS pct_of_all
FROM (SELECT * FROM (SELECT DISTINCT segment_t1 FROM segment_migration),
                    (SELECT DISTINCT segment_t2 FROM segment_migration))
LEFT JOIN segment_migration USING (segment_t1, segment_t2)
GROUP BY segment_t1, segment_t2
