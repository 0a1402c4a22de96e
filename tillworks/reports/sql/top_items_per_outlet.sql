SELECT outlet_id, month,
       CAST(row_number() OVER (PARTITION BY outlet_id, month
                               ORDER BY coalesce(sum(net), 0) DESC, item_id) AS INTEGER) AS item_rank,
       item_id, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(net), 0) AS DOUBLE) AS net_sales
FROM sales
WHERE item_id IS NOT NULL AND outlet_id IS NOT NULL AND sold_at IS NOT NULL
GROUP BY outlet_id, month, item_id
QUALIFY item_rank <= 10
