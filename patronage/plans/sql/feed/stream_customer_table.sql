-- uses: customer_table
SELECT * FROM customer_table
