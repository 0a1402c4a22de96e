SELECT CAST(grouping(retail_id, category, month) AS INTEGER) AS total_level, retail_id, category,
       month, count(DISTINCT transaction_id) AS n_transactions,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(net), 0) AS DOUBLE) AS net_sales
FROM sales LEFT JOIN items USING (item_id)
GROUP BY CUBE (retail_id, category, month)
HAVING count(*) > 0
