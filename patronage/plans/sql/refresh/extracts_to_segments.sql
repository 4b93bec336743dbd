-- uses: branch = rfm_segments(ledger: ingest_ledger), homes = rfm_table(ledger: ingest_ledger)
SELECT customer_id, country, branch.* EXCLUDE (customer_id, rfm_score_sum, rfm_score_code)
FROM branch JOIN homes USING (customer_id)
