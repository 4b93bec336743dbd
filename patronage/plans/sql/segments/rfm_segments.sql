-- uses: scored
SELECT * EXCLUDE (population, segment), r_score + f_score + m_score AS rfm_score_sum,
       concat(r_score, f_score, m_score) AS rfm_score_code, segment
FROM scored
