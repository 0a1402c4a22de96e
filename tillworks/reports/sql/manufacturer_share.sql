SELECT category, month, manufacturer_id, CAST(net AS DOUBLE) AS net_sales,
       CASE WHEN sum(net) OVER market > 0
            THEN CAST(net AS DOUBLE) / sum(net) OVER market END AS share,
       CAST(rank() OVER (market ORDER BY net DESC) AS INTEGER) AS sales_rank
FROM (
    SELECT category, month, manufacturer_id, coalesce(sum(net), 0) AS net
    FROM sales JOIN items USING (item_id)
    WHERE category IS NOT NULL AND month IS NOT NULL GROUP BY ALL
)
WINDOW market AS (PARTITION BY category, month)
