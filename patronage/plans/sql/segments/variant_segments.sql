-- uses: variants = scored(measured: variant_measures)
SELECT population AS variant, customer_id, r_score, f_score, m_score, segment FROM variants
