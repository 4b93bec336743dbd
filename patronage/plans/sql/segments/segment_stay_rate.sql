-- uses: segment_migration
SELECT coalesce(segment_t1, 'ALL') AS segment, count(*) AS customers,
       count(*) FILTER (segment_t1 = segment_t2) AS stayed, 100 * stayed / customers AS stay_pct
FROM segment_migration GROUP BY ROLLUP (segment_t1) HAVING customers > 0
