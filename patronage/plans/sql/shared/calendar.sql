-- uses: ledger
SELECT max(invoice_ts)::DATE + 1 AS snapshot_date,
       date_trunc('month', max(invoice_ts))::DATE AS last_month
FROM ledger
