-- uses: rfm_segments, segment_order
WITH groups AS (
    SELECT segment, unnest(['recency', 'frequency', 'monetary']) AS metric
    FROM (SELECT segment FROM segment_order UNION ALL SELECT 'ALL')
), members AS (
    SELECT groups.*, CASE metric WHEN 'recency' THEN recency_days WHEN 'frequency' THEN frequency
                                 ELSE monetary END::DOUBLE AS x
    FROM groups LEFT JOIN rfm_segments ON groups.segment IN (rfm_segments.segment, 'ALL')
)
SELECT segment, metric, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS maximum
FROM members GROUP BY ALL
