-- uses: classified = classify_transactions(ledger: feed_lines)
SELECT * FROM classified
