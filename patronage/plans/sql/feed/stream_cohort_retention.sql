-- uses: final = retention_matrix(ledger: combined_ledger)
SELECT * FROM final
