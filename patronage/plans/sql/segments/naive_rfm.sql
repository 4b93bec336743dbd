-- uses: naive = scored(measured: naive_measures)
SELECT customer_id, recency_days AS naive_recency_days, frequency AS naive_frequency,
       monetary AS naive_monetary, r_score, f_score, m_score, segment AS naive_segment
FROM naive
