-- uses: classify_transactions
WITH entities AS (
    SELECT 'invoice' AS entity_kind, invoice AS entity_id, * FROM classify_transactions
    UNION ALL
    SELECT 'customer', customer_id::VARCHAR, * FROM classify_transactions
)
SELECT entity_kind, entity_id, count(*) AS line_count, sum(line_value) AS total_value
FROM entities WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING bool_and(transaction_type NOT IN ('sale', 'cancellation', 'free_item'))
