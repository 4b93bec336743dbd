-- uses: members
SELECT customer_id, cohort_month FROM members
