WITH months AS (
    SELECT retail_id, category, item_id, month, sum(quantity) AS units, sum(net) / units AS price
    FROM purchases JOIN items USING (item_id)
    WHERE net > 0 AND category IS NOT NULL
    GROUP BY retail_id, category, item_id, month
), links AS (
    SELECT retail_id, category, later.month, count(*) AS n_items,
           sqrt(sum(later.price * earlier.units) / sum(earlier.price * earlier.units)
                * sum(later.price * later.units) / sum(earlier.price * later.units)) AS link
    FROM months later JOIN months earlier USING (retail_id, category, item_id)
    WHERE later.month = earlier.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY retail_id, category ORDER BY month) AS price_index
FROM links
