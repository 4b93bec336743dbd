-- uses: rfm_segments, score_cells
SELECT r_score, f_score, m_score, score_cells.segment, count(customer_id) AS customers,
       coalesce(sum(monetary), 0) AS revenue
FROM score_cells LEFT JOIN rfm_segments USING (r_score, f_score, m_score)
GROUP BY ALL
