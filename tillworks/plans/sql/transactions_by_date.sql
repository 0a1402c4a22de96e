SELECT retail_id, business_date, count(*) AS n_transactions,
       count(DISTINCT customer_id) AS n_customers,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_amount
FROM headers
GROUP BY ALL
