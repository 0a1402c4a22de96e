WITH delivered AS (
    SELECT retail_id, count(*) AS n_headers FROM headers GROUP BY ALL
), stored AS (
    SELECT retail_id, count(DISTINCT transaction_id) AS n_baskets, count(*) AS n_lines,
           sum(net) AS net
    FROM sales JOIN tenants USING (retail_id) GROUP BY ALL
)
SELECT retail_id, coalesce(schema_name, '') AS schema_name, n_schemas IS NOT NULL AS loaded,
       if(loaded, coalesce(n_headers, 0), 0) AS n_transactions,
       coalesce(n_baskets, 0) AS n_baskets, coalesce(n_lines, 0) AS n_lines,
       CAST(coalesce(net, 0) AS DOUBLE) AS net_sales,
       if(loaded, 0, coalesce(n_headers, 0)) AS n_rejected
FROM (SELECT retail_id FROM retailers UNION SELECT retail_id FROM headers)
LEFT JOIN tenants USING (retail_id)
LEFT JOIN delivered USING (retail_id)
LEFT JOIN stored USING (retail_id)
