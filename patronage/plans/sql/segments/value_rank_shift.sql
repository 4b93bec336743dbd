-- uses: rfm_table, naive_rfm
SELECT customer_id, monetary, naive_monetary, rank() OVER (ORDER BY monetary DESC) AS clean_rank,
       rank() OVER (ORDER BY naive_monetary DESC) AS naive_rank,
       clean_rank - naive_rank AS rank_shift
FROM rfm_table JOIN naive_rfm USING (customer_id)
