WITH RECURSIVE forerunners AS (
    SELECT item_id, item_id AS final_item_id, 0 AS n_links
    FROM items WHERE replaced_by IS NULL OR replaced_by NOT IN (SELECT item_id FROM items)
    UNION ALL
    SELECT items.item_id, final_item_id, n_links + 1
    FROM forerunners JOIN items ON items.replaced_by = forerunners.item_id
)
SELECT item_id, final_item_id, n_links, final_item_id IS NULL AS in_loop,
       CAST(coalesce(if(in_loop, units, sum(units) OVER (PARTITION BY final_item_id)), 0) AS BIGINT)
           AS lineage_units
FROM items
LEFT JOIN forerunners USING (item_id)
LEFT JOIN (SELECT item_id, sum(quantity) AS units FROM lines GROUP BY ALL) USING (item_id)
