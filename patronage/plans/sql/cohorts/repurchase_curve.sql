-- uses: purchases, members, calendar
WITH days AS (
    SELECT DISTINCT customer_id, invoice_ts::DATE AS day FROM purchases
), waits AS (
    SELECT CASE WHEN left_censored THEN 'left_censored'
                WHEN row_number() OVER own = 1 THEN 'first' ELSE 'later' END AS wait_kind,
           (coalesce(lead(day) OVER own, snapshot_date - 1) - day)::INT AS wait_days,
           lead(day) OVER own IS NOT NULL AS ended
    FROM days JOIN members USING (customer_id), calendar
    WINDOW own AS (PARTITION BY customer_id ORDER BY day)
), lengths AS (
    SELECT wait_kind, wait_days,
           (sum(count(*)) OVER (PARTITION BY wait_kind ORDER BY wait_days DESC))::BIGINT AS waiting,
           count(*) FILTER (ended) AS repurchased, count(*) FILTER (NOT ended) AS still_open
    FROM waits GROUP BY wait_kind, wait_days
)
SELECT *, 100 - 100 * product(1 - repurchased / waiting) OVER so_far AS cumulative_repurchase_pct
FROM lengths WINDOW so_far AS (PARTITION BY wait_kind ORDER BY wait_days)
