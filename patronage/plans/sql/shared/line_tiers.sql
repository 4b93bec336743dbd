-- uses: classify_transactions
SELECT invoice_ts, line_value AS naive_raw_total,
       if(transaction_type = 'sale', line_value, 0) AS gross_merchandise_sales,
       if(transaction_type = 'cancellation', -line_value, 0) AS return_value,
       gross_merchandise_sales - return_value AS net_merchandise_sales,
       if(transaction_type = 'non_merchandise', line_value, 0) AS non_merchandise_charges,
       if(transaction_type IN ('bad_debt_adjustment', 'stock_correction',
                               'stock_inbound_no_customer'), line_value, 0)
           AS excluded_non_revenue_total,
       net_merchandise_sales + non_merchandise_charges + excluded_non_revenue_total
           AS reconciled_total,
       if(transaction_type = 'unclassified', line_value, 0) AS reconciliation_diff
FROM classify_transactions
