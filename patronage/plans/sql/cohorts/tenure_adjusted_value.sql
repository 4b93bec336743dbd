-- uses: members, customer_table, calendar
SELECT cohort_month, count(*) AS customers, sum(net_revenue) AS revenue,
       sum(active_months)::BIGINT AS active_months,
       date_diff('month', cohort_month, last_month)::INT + 1 AS observed_months,
       revenue / sum(active_months) AS revenue_per_active_month,
       revenue / (customers * observed_months) AS revenue_per_customer_month
FROM members JOIN customer_table USING (customer_id), calendar
GROUP BY cohort_month, last_month
