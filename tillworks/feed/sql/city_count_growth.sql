WITH readings AS (
    SELECT *, count - lag(count) OVER (
        PARTITION BY country, city ORDER BY msg_ts, msg_partition, msg_offset) AS step
    FROM delivered_records WHERE city IS NOT NULL AND country IS NOT NULL AND count >= 0
)
SELECT country, city, CAST(date_trunc('month', msg_ts) AS DATE) AS month, count(*) AS n_records,
       count(*) FILTER (step < 0) AS n_resets,
       CAST(coalesce(sum(if(step < 0, count, step)), 0) AS BIGINT) AS gained
FROM readings
GROUP BY ALL
