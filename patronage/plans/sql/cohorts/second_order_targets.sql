-- uses: purchases, calendar
WITH orders AS (
    SELECT customer_id, min(invoice_ts) AS placed FROM purchases GROUP BY customer_id, invoice
), buyers AS (
    SELECT customer_id, list(placed ORDER BY placed) AS times FROM orders GROUP BY customer_id
)
SELECT customer_id, times[1] AS first_order_ts, times[2] AS second_order_ts,
       (second_order_ts::DATE - first_order_ts::DATE)::INT AS days_to_second,
       (snapshot_date - first_order_ts::DATE)::INT AS days_since_first,
       CASE WHEN len(times) > 1 THEN 'repeated' WHEN days_since_first < 30 THEN 'waiting'
            WHEN days_since_first > 45 THEN 'missed' ELSE 'due' END AS status
FROM buyers, calendar
