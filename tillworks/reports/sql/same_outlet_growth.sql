WITH months AS (
    SELECT retail_id, outlet_id, month, coalesce(sum(total_amount), 0) AS takings
    FROM headers GROUP BY ALL
)
SELECT retail_id, later.month, count(*) AS n_outlets, CAST(sum(later.takings) AS DOUBLE) AS amount,
       CAST(sum(earlier.takings) AS DOUBLE) AS previous_amount,
       CASE WHEN previous_amount > 0
            THEN sum(later.takings - earlier.takings) / previous_amount END AS growth
FROM months later JOIN months earlier USING (retail_id, outlet_id)
WHERE later.month = earlier.month + INTERVAL 1 MONTH
GROUP BY retail_id, later.month
