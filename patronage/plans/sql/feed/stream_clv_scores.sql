-- uses: final = scores_today(ledger: combined_ledger)
SELECT * FROM final
