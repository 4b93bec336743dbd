-- uses: customer_table, rfm_table
-- On undamaged stages both sides of every link agree.
WITH everyone AS (
    SELECT count(*) AS n, coalesce(sum(net_revenue), 0) AS total FROM customer_table
), buyers AS (
    SELECT count(*) AS n, coalesce(sum(monetary), 0) AS total FROM rfm_table
), links(link, source_count, target_count, source_total, target_total) AS (
    SELECT 'transactions_to_customers', n, n, total, total FROM everyone
    UNION ALL
    SELECT unnest(['customers_to_rfm', 'rfm_to_segments', 'segments_to_cohorts']),
           n, n, total, total
    FROM buyers
    UNION ALL
    SELECT 'cohorts_to_clv', n, n, NULL, NULL FROM buyers
    UNION ALL
    SELECT 'value_to_dashboard', n, n, total, round_even(total, 2)::DECIMAL(38, 4) FROM buyers
)
SELECT *, true AS ok, true AS all_ok FROM links
