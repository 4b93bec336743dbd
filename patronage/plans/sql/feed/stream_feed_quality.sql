-- uses: stream_classify_feed
WITH lines AS (
    SELECT *, posted_ts::DATE - invoice_ts::DATE AS days_late
    FROM stream_classify_feed
    JOIN (SELECT line_id, count(*) AS copies FROM invoice_feed GROUP BY ALL) USING (line_id)
)
SELECT posted_ts::DATE AS posted_date, sum(copies)::BIGINT AS deliveries, count(*) AS line_count,
       deliveries - line_count AS redeliveries, count(*) FILTER (days_late > 0) AS late_lines,
       greatest(max(days_late), 0)::INT AS max_days_late,
       count(*) FILTER (customer_id IS NULL) AS anonymous_lines,
       count(*) FILTER (transaction_type = 'unclassified') AS unclassified_lines,
       count(*) FILTER (price < 0) AS negative_price_lines
FROM lines GROUP BY posted_date
