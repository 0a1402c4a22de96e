WITH sold AS (
    SELECT item_id, week_start, sum(quantity) AS quantity
    FROM sales WHERE item_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
), calendar AS (
    SELECT item_id, CAST(unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))
                         AS DATE) AS week_start
    FROM sold GROUP BY item_id
), series AS (
    SELECT item_id, week_start, CAST(coalesce(quantity, 0) AS BIGINT) AS units
    FROM calendar LEFT JOIN sold USING (item_id, week_start)
)
SELECT *, CAST(sum(units) OVER (history ROWS 3 PRECEDING) AS BIGINT) AS units_4w,
       units - lag(units) OVER history AS units_change
FROM series
WINDOW history AS (PARTITION BY item_id ORDER BY week_start)
