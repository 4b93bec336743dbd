-- uses: rfm_segments, variant_segments
SELECT count(*) AS champions, count(*) FILTER (r_score < 4) AS recency_demoted,
       count(*) FILTER (m_score < 4) AS monetary_demoted,
       count(*) FILTER (segment <> 'Champions') AS either_demoted,
       100 * avg((r_score < 4)::INT) AS recency_demoted_pct
FROM variant_segments
WHERE variant = 'quartiles_instead_of_quintiles'
  AND customer_id IN (SELECT customer_id FROM rfm_segments WHERE segment = 'Champions')
