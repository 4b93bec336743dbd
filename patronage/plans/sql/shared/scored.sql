-- uses: measured, score_cells
-- Each population has its own edges. They are kept multiplied by the number of bins, so that
-- interpolation stays exact.
WITH sorted AS (
    SELECT population, bins, count(*) AS n,
           list(recency_days ORDER BY recency_days) AS r, list(monetary ORDER BY monetary) AS m
    FROM measured GROUP BY ALL
), edges AS (
    SELECT population, k * (n - 1) // bins + 1 AS i, k * (n - 1) % bins AS rest,
           bins * r[i] + rest * (r[least(i + 1, n)] - r[i]) AS r_edge,
           bins * m[i] + rest * (m[least(i + 1, n)] - m[i]) AS m_edge
    FROM sorted, unnest(range(1, bins)) AS steps(k)
), listed AS (
    SELECT population, list(r_edge) AS r_edges, list(m_edge) AS m_edges FROM edges GROUP BY ALL
), scores AS (
    SELECT population, customer_id, recency_days, frequency, monetary,
           (bins - len([e FOR e IN r_edges IF e < bins * recency_days]))::INT AS r_score,
           CASE WHEN frequency >= 10 THEN 5 WHEN frequency >= 5 THEN 4 WHEN frequency >= 3 THEN 3
                ELSE frequency::INT END AS f_score,
           (1 + len([e FOR e IN m_edges IF e < bins * monetary]))::INT AS m_score
    FROM measured JOIN listed USING (population)
)
SELECT * FROM scores JOIN score_cells USING (r_score, f_score, m_score)
