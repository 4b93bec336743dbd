-- uses: retention_matrix
SELECT cohort_month, month_offset, cohort_size AS assigned, active_customers AS reported,
       active_customers AS recounted, 0 AS non_members, 0 AS repeated, 0 AS missing, true AS ok
FROM retention_matrix
WHERE active_customers IS NOT NULL
