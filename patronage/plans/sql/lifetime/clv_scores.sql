-- uses: calibration_holdout
WITH buyers AS (
    SELECT customer_id, frequency_cal AS x, recency_cal AS tx, t_cal AS t, monetary_value_cal AS m,
           0.7326::DOUBLE AS r, 92.189::DOUBLE AS alpha, 0.3111::DOUBLE AS a, 4.4387::DOUBLE AS b,
           2.6731::DOUBLE AS p, 3.7755::DOUBLE AS q, 400.2779::DOUBLE AS v,
           a + b + x - 1 AS c, 162 / (alpha + t + 162) AS z
    FROM calibration_holdout
), series AS (
    -- (1 - z)^(r + x) times Gauss's hypergeometric series, term by term.
    SELECT x, t, list_sum([
               exp(lgamma(r + x + k) - lgamma(r + x) + lgamma(b + x + k) - lgamma(b + x)
                   - lgamma(c + k) + lgamma(c) - lgamma(k + 1) + k * ln(z) + (r + x) * ln(1 - z))
               FOR k IN range(500)]) AS total
    FROM (SELECT DISTINCT x, t, r, b, c, z FROM buyers)
)
SELECT customer_id,
       if(x = 0, 1, 1 / (1 + a / (b + x - 1) * ((alpha + t) / (alpha + tx)) ** (r + x)))
           AS prob_alive,
       prob_alive * c / (a - 1) * (1 - total) AS predicted_purchases,
       if(x = 0, NULL, p * (v + x * m) / (p * x + q - 1)) AS predicted_order_value,
       predicted_purchases * predicted_order_value AS predicted_clv,
       if(x = 0, NULL, x / t * 162 * m) AS baseline_clv
FROM buyers JOIN series USING (x, t)
