SELECT retail_id, coalesce(schema_name, '') AS schema_name, coalesce(n_schemas, 0) AS n_schemas,
       (SELECT count(*) FROM headers WHERE headers.retail_id = ids.retail_id) AS n_transactions
FROM (SELECT retail_id FROM retailers UNION SELECT retail_id FROM headers) ids
LEFT JOIN tenants USING (retail_id)
