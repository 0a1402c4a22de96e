WITH traffic AS (
    SELECT outlet_id, business_date AS day, count(*) AS n FROM headers GROUP BY ALL
), spells AS (
    SELECT outlet_id, item_id, business_date AS last_sale,
           lead(business_date) OVER (shelf ORDER BY business_date) AS next_sale,
           min(business_date) OVER shelf AS first_day, max(business_date) OVER shelf AS last_day,
           sum(count(*)) OVER shelf AS n_sales
    FROM purchases WHERE outlet_id IS NOT NULL
    GROUP BY outlet_id, item_id, business_date
    WINDOW shelf AS (PARTITION BY outlet_id, item_id)
), measured AS (
    SELECT *,
           (SELECT CAST(sum(n) AS BIGINT) FROM traffic WHERE outlet_id = spells.outlet_id
            AND day > last_sale AND coalesce(day < next_sale, true)) AS n_transactions,
           (SELECT sum(n) FROM traffic WHERE outlet_id = spells.outlet_id
            AND day >= first_day AND (day <= last_day OR next_sale IS NULL)) AS n_chances
    FROM spells WHERE n_sales >= 7
)
SELECT outlet_id, item_id, last_sale, next_sale, next_sale IS NULL AS is_open, n_transactions,
       n_sales * n_transactions / n_chances AS missed_sales
FROM measured
WHERE n_sales * n_transactions >= 7 * n_chances
