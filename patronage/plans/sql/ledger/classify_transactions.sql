-- uses: ledger
SELECT *,
       CASE WHEN stock_code = 'B' THEN 'bad_debt_adjustment'
            WHEN stock_code IN ('POST', 'DOT', 'C2', 'D', 'S', 'BANK CHARGES', 'ADJUST', 'ADJUST2',
                                'AMAZONFEE', 'CRUK', 'TEST001', 'TEST002') THEN 'non_merchandise'
            WHEN starts_with(invoice, 'C') THEN 'cancellation'
            WHEN quantity < 0 AND price = 0 THEN 'stock_correction'
            WHEN quantity > 0 AND price = 0 AND customer_id IS NOT NULL THEN 'free_item'
            WHEN quantity > 0 AND price > 0 THEN 'sale'
            WHEN quantity > 0 AND price = 0 THEN 'stock_inbound_no_customer'
            ELSE 'unclassified' END AS transaction_type,
       (quantity * price)::DECIMAL(38, 4) AS line_value
FROM ledger
