-- uses: tiers = line_tiers(ledger: feed_lines)
SELECT invoice_ts::DATE AS invoice_date, count(*) AS line_count,
       sum(COLUMNS(* EXCLUDE (invoice_ts, reconciled_total)))
FROM tiers GROUP BY invoice_date
