WITH choices AS (
    SELECT customer_id, category, business_date, manufacturer_id
    FROM purchases JOIN items USING (item_id)
    WHERE customer_id IS NOT NULL AND category IS NOT NULL AND manufacturer_id IS NOT NULL
    GROUP BY customer_id, category, business_date, manufacturer_id
    QUALIFY row_number() OVER (PARTITION BY customer_id, category, business_date
                               ORDER BY sum(quantity) DESC, manufacturer_id) = 1
), moves AS (
    SELECT category, manufacturer_id AS from_id,
           lead(manufacturer_id) OVER (PARTITION BY customer_id, category ORDER BY business_date)
           AS to_id
    FROM choices
)
SELECT category, from_id, to_id, count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY category, from_id) AS share
FROM moves WHERE to_id IS NOT NULL
GROUP BY category, from_id, to_id
