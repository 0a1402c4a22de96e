WITH points AS (
    SELECT category, item_id, ln(sum(quantity)) AS y,
           ln(CAST(sum(net) AS DOUBLE) / sum(quantity)) AS x
    FROM purchases JOIN items USING (item_id)
    WHERE category IS NOT NULL AND net > 0 GROUP BY category, item_id, week_start
), centred AS (
    SELECT category, item_id, y - avg(y) OVER item AS dy, x - avg(x) OVER item AS dx,
           max(x) OVER item - min(x) OVER item AS variation
    FROM points WINDOW item AS (PARTITION BY item_id)
)
SELECT category, count(DISTINCT item_id) AS n_items, count(*) AS n_points,
       CASE WHEN max(variation) > 1e-9 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
FROM centred
GROUP BY category
