SELECT r::INT AS r_score, f::INT AS f_score, m::INT AS m_score,
       CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN f >= 4 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f IN (2, 3) THEN 'Potential Loyalists'
            WHEN r >= 4 AND f = 1 THEN 'New Customers'
            WHEN r <= 2 AND f >= 3 THEN 'At Risk'
            WHEN r IN (2, 3) AND f <= 2 THEN 'About To Sleep'
            WHEN r = 1 AND f <= 2 THEN 'Hibernating'
            ELSE 'Need Attention' END AS segment
FROM range(1, 6) AS rs(r), range(1, 6) AS fs(f), range(1, 6) AS ms(m)
