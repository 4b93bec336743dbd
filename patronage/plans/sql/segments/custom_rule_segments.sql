-- uses: rfm_segments
WITH tried AS (
    SELECT rule_set, customer_id, rule_id, segment_label,
           (r_score < r_min OR r_score > r_max OR f_score < f_min OR f_score > f_max
            OR m_score < m_min OR m_score > m_max) IS NOT TRUE AS fits
    FROM rfm_segments, segment_rule_sets
)
SELECT rule_set, customer_id, min(rule_id) FILTER (fits) AS rule_id,
       coalesce(arg_min(segment_label, rule_id) FILTER (fits), 'Need Attention') AS segment
FROM tried GROUP BY rule_set, customer_id
