WITH weights AS (
    SELECT retail_id, month, outlet_id, coalesce(sum(net), 0) AS weight,
           count(*) OVER active AS n_active, sum(sum(net)) OVER active AS active_weight
    FROM purchases WHERE outlet_id IS NOT NULL GROUP BY retail_id, month, outlet_id
    WINDOW active AS (PARTITION BY retail_id, month)
)
SELECT retail_id, month, item_id, count(*) AS n_outlets, count(*) / n_active AS numeric_share,
       CASE WHEN active_weight > 0
            THEN CAST(sum(weight) AS DOUBLE) / active_weight END AS weighted_share
FROM (SELECT DISTINCT retail_id, month, outlet_id, item_id FROM purchases)
JOIN weights USING (retail_id, month, outlet_id)
GROUP BY retail_id, month, item_id, n_active, active_weight
