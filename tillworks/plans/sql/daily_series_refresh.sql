WITH stored AS (
    SELECT retail_id, outlet_id, business_date, count(DISTINCT transaction_id) AS n_transactions,
           count(*) AS n_lines, CAST(coalesce(sum(net), 0) AS DOUBLE) AS net_sales
    FROM sales GROUP BY ALL
), rebuilt AS (
    SELECT retail_id, outlet_id, CAST(sold_at AS DATE) AS business_date,
           count(DISTINCT transaction_id) AS n_transactions, count(*) AS n_lines,
           CAST(coalesce(sum(net), 0) AS DOUBLE) AS net_sales
    FROM lines JOIN corrected_headers USING (transaction_id) GROUP BY ALL
)
SELECT *, true AS restated FROM (FROM rebuilt EXCEPT FROM stored)
UNION ALL
SELECT *, false FROM (FROM rebuilt INTERSECT FROM stored)
