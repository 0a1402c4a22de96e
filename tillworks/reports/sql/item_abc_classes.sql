WITH totals AS (
    SELECT retail_id, item_id, sum(net) AS net
    FROM sales WHERE item_id IS NOT NULL GROUP BY ALL HAVING sum(net) > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS item_rank, sum(net) OVER best_first AS so_far,
           sum(net) OVER (PARTITION BY retail_id) AS whole
    FROM totals WINDOW best_first AS (PARTITION BY retail_id ORDER BY net DESC, item_id)
)
SELECT retail_id, item_id, CAST(net AS DOUBLE) AS net_sales, item_rank,
       CAST(so_far AS DOUBLE) / whole AS cumulative_share,
       CASE WHEN so_far - net < 0.80 * whole THEN 'A' WHEN so_far - net < 0.95 * whole THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
