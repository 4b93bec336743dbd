-- uses: classify_transactions
SELECT * FROM classify_transactions WHERE transaction_type = 'sale' AND customer_id IS NOT NULL
