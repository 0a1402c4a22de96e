WITH members AS (
    SELECT retail_id, customer_id, min(month) AS cohort_month,
           count(*) OVER (PARTITION BY retail_id, min(month)) AS cohort_size
    FROM headers WHERE customer_id IS NOT NULL GROUP BY retail_id, customer_id
)
SELECT retail_id, cohort_month,
       CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS n_active, n_active / cohort_size AS retention
FROM headers JOIN members USING (retail_id, customer_id)
WHERE sold_at IS NOT NULL
GROUP BY retail_id, cohort_month, months_since, cohort_size
