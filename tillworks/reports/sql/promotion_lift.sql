WITH weeks AS (
    SELECT item_id, sum(quantity) AS units, avg(if(discount > 0, 1, 0)) > 0.5 AS promoted
    FROM purchases GROUP BY item_id, week_start
)
SELECT item_id, count(*) FILTER (promoted) AS promoted_weeks,
       count(*) FILTER (NOT promoted) AS regular_weeks,
       avg(units) FILTER (promoted) AS promoted_units,
       avg(units) FILTER (NOT promoted) AS regular_units, promoted_units / regular_units AS lift
FROM weeks
GROUP BY item_id
HAVING promoted_weeks > 0 AND regular_weeks > 0
