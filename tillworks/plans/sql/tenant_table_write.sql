SELECT retail_id, coalesce(schema_name, '') AS schema_name,
       count(*) FILTER (conforms) AS n_stored, count(*) FILTER (NOT conforms) AS n_rejected,
       CAST(coalesce(sum(total_amount) FILTER (conforms), 0) AS DOUBLE) AS stored_amount
FROM (
    SELECT *, schema_name IS NOT NULL AND outlet_id IS NOT NULL AND business_date IS NOT NULL
              AND total_amount IS NOT NULL AS conforms
    FROM headers LEFT JOIN tenants USING (retail_id)
)
GROUP BY ALL
