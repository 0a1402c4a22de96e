WITH months AS (
    SELECT retail_id, item_id, month, sum(quantity) AS units, CAST(100 * sum(net) AS HUGEINT) AS cents
    FROM purchases WHERE net > 0 GROUP BY ALL
    UNION ALL
    SELECT retail_id, NULL, month, NULL, CAST(100 * coalesce(sum(net), 0) AS HUGEINT)
    FROM sales WHERE month IS NOT NULL AND (quantity > 0 AND net > 0 AND item_id NOT NULL) IS NOT TRUE
    GROUP BY retail_id, month
), earlier AS (
    SELECT retail_id, item_id, CAST(month + INTERVAL 1 MONTH AS DATE) AS month, units AS old_units,
           cents AS old_cents
    FROM months
), pairs AS (
    SELECT *, (2 * old_cents * units + old_units) // (2 * old_units) AS at_old_price
    FROM months FULL JOIN earlier USING (retail_id, item_id, month)
)
SELECT retail_id, month, sum(old_cents) / 100 AS previous_sales,
       coalesce(sum(cents - at_old_price), 0) / 100 AS price_effect,
       coalesce(sum(at_old_price - old_cents), 0) / 100 AS volume_effect,
       coalesce(sum(cents) FILTER (item_id NOT NULL AND old_cents IS NULL), 0) / 100 AS new_items_effect,
       coalesce(-sum(old_cents) FILTER (item_id NOT NULL AND cents IS NULL), 0) / 100 AS lost_items_effect,
       coalesce(sum(coalesce(cents, -old_cents)) FILTER (item_id IS NULL), 0) / 100 AS other_effect,
       sum(cents) / 100 AS sales
FROM pairs
GROUP BY retail_id, month
HAVING count(cents) > 0 AND count(old_cents) > 0
