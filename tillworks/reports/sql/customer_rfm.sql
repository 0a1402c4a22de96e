WITH customers AS (
    SELECT retail_id, customer_id,
           CAST(max(max(business_date)) OVER () - max(business_date) AS INTEGER) AS recency_days,
           count(*) AS frequency, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS spend
    FROM headers WHERE customer_id IS NOT NULL AND sold_at IS NOT NULL
    GROUP BY retail_id, customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (retailer ORDER BY recency_days DESC) - 1)
                // count(*) OVER retailer AS INTEGER) AS r_score,
       CAST(1 + 5 * (rank() OVER (retailer ORDER BY frequency) - 1)
                // count(*) OVER retailer AS INTEGER) AS f_score,
       CAST(1 + 5 * (rank() OVER (retailer ORDER BY spend) - 1)
                // count(*) OVER retailer AS INTEGER) AS m_score
FROM customers
WINDOW retailer AS (PARTITION BY retail_id)
