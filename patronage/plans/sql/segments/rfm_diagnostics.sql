-- uses: rfm_table, customer_table, classify_transactions
WITH manual AS (
    SELECT customer_id, -sum(line_value) AS manual_value FROM classify_transactions
    WHERE transaction_type = 'cancellation' AND stock_code = 'M' GROUP BY ALL
), buyers AS (
    SELECT recency_days, frequency, monetary, return_value, manual_value,
           (recency_days - avg(recency_days) OVER ())
               / nullif(stddev_pop(recency_days) OVER (), 0) AS r,
           (frequency - avg(frequency) OVER ()) / nullif(stddev_pop(frequency) OVER (), 0) AS f,
           (monetary - avg(monetary) OVER ()) / nullif(stddev_pop(monetary) OVER (), 0) AS m
    FROM rfm_table JOIN customer_table USING (customer_id) LEFT JOIN manual USING (customer_id)
)
SELECT avg(r ** 3) AS recency_skew, avg(r ** 4) - 3 AS recency_kurtosis,
       avg(f ** 3) AS frequency_skew, avg(f ** 4) - 3 AS frequency_kurtosis,
       avg(m ** 3) AS monetary_skew, avg(m ** 4) - 3 AS monetary_kurtosis,
       count(*) FILTER (monetary < 0) AS n_negative,
       count(*) FILTER (monetary < 0 AND return_value > 0 AND 2 * manual_value > return_value)
           AS n_manual_driven,
       100 * n_manual_driven / greatest(n_negative, 1) AS pct_manual_driven,
       coalesce(sum(monetary) FILTER (monetary < 0), 0) AS total_negative_monetary,
       100 * total_negative_monetary / nullif(sum(monetary), 0) AS pct_of_total_net_revenue,
       count(*) FILTER (frequency = 1) AS n_single, 100 * avg((frequency = 1)::INT) AS pct_single,
       median(recency_days::DOUBLE) FILTER (frequency = 1) AS median_recency_single,
       median(recency_days::DOUBLE) FILTER (frequency > 1) AS median_recency_multi,
       median(monetary::DOUBLE) FILTER (frequency = 1) AS median_monetary_single,
       median(monetary::DOUBLE) FILTER (frequency > 1) AS median_monetary_multi
FROM buyers
