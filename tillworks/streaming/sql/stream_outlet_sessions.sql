WITH pauses AS (
    SELECT *, sold_at - lag(sold_at) OVER (PARTITION BY outlet_id ORDER BY sold_at) AS pause
    FROM headers WHERE outlet_id IS NOT NULL AND sold_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
              OVER (PARTITION BY outlet_id ORDER BY sold_at) AS session_number
    FROM pauses
)
SELECT outlet_id, min(sold_at) AS first_sale, max(sold_at) AS last_sale, count(*) AS n_transactions,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_amount
FROM numbered
GROUP BY outlet_id, session_number
