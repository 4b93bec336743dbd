-- uses: customer_table, merged = customer_table(ledger: combined_ledger)
SELECT *,
       CASE WHEN customer_id NOT IN (SELECT customer_id FROM customer_table) THEN 'inserted'
            WHEN customer_id IN (SELECT customer_id FROM (FROM merged EXCEPT FROM customer_table))
                THEN 'updated'
            ELSE 'unchanged' END AS change_kind
FROM merged
