-- uses: customer_table
SELECT customer_id, country, order_count, cancellation_order_count, item_count, return_value,
       net_revenue, 'no_sale_orders_cancellation_only' AS exclusion_reason
FROM customer_table WHERE sale_order_count = 0
