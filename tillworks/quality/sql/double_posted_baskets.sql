WITH baskets AS (
    SELECT transaction_id, retail_id, outlet_id, customer_id, sold_at, count(*) AS n_lines,
           list_sort(list((item_id, quantity, unit_price))) AS contents
    FROM sales WHERE outlet_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
)
SELECT transaction_id, lag(transaction_id) OVER alike AS previous_id, outlet_id, sold_at, n_lines
FROM baskets
WINDOW alike AS (
    PARTITION BY retail_id, outlet_id, customer_id, contents ORDER BY sold_at, transaction_id)
QUALIFY sold_at <= lag(sold_at) OVER alike + INTERVAL 120 SECOND
