WITH sums AS (SELECT transaction_id, count(*) AS n, sum(net) AS net FROM lines GROUP BY ALL)
SELECT transaction_id, retail_id,
       CASE WHEN retail_id IS NULL THEN 'no_header' WHEN n IS NULL THEN 'no_lines'
            WHEN total_amount IS NULL THEN 'no_total'
            WHEN abs(total_amount - coalesce(net, 0)) >= 0.01 THEN 'mismatch' END AS problem,
       coalesce(n, 0) AS n_lines, CAST(total_amount AS DOUBLE) AS header_amount,
       CAST(coalesce(net, 0) AS DOUBLE) AS line_amount,
       CAST(total_amount - coalesce(net, 0) AS DOUBLE) AS difference
FROM headers FULL JOIN sums USING (transaction_id)
WHERE problem IS NOT NULL
