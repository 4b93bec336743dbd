-- uses: rfm_segments
WITH scores AS (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
           unnest([r_score, f_score, m_score]) AS score,
           unnest([recency_days, frequency, monetary])::DOUBLE AS x
    FROM rfm_segments
)
SELECT metric, score, min(x) AS lowest, max(x) AS highest, count(*) AS customers,
       100 * count(*) / (SELECT count(*) FROM rfm_segments) AS pct_of_customers
FROM scores GROUP BY metric, score
