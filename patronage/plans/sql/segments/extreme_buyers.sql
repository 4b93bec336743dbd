-- uses: rfm_table, customer_table
SELECT extreme,
       row_number() OVER (PARTITION BY extreme ORDER BY x, customer_id)::INT AS extreme_rank,
       customer_id, recency_days, frequency, monetary, gross_revenue, return_value
FROM rfm_table JOIN customer_table USING (customer_id),
     LATERAL (VALUES ('highest_monetary', -monetary), ('lowest_monetary', monetary),
                     ('highest_frequency', -frequency)) AS ends(extreme, x)
QUALIFY extreme_rank <= 10
