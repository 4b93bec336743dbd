-- uses: customer_table
WITH numbers AS (
    SELECT COLUMNS(*)::DOUBLE FROM (
        SELECT * EXCLUDE (customer_id, country) REPLACE (
                   epoch(first_purchase_date) AS first_purchase_date,
                   epoch(last_purchase_date) AS last_purchase_date)
        FROM (SELECT 1) AS always(row) LEFT JOIN customer_table ON true)
), countries AS (
    SELECT country, count(*) AS n FROM customer_table WHERE country IS NOT NULL GROUP BY ALL
)
SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS minimum,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75,
       max(x) AS maximum
FROM numbers UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE row)))
GROUP BY column_name
UNION ALL BY NAME
SELECT 'country' AS column_name, coalesce(sum(n), 0)::BIGINT AS n, count(*) AS n_distinct,
       first(country ORDER BY n DESC, country) AS top_value, max(n) AS top_count
FROM countries
