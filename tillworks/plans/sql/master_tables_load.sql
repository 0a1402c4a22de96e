SELECT *, n_source_rows - n_rows AS n_superseded
FROM (
    SELECT 'item_master' AS table_name, count(*) AS n_source_rows, count(DISTINCT item_id) AS n_rows
    FROM item_records
    UNION ALL
    SELECT 'manufacturer_master', count(*), count(DISTINCT manufacturer_id)
    FROM manufacturer_records
    UNION ALL
    SELECT 'outlet_master', count(*), count(DISTINCT outlet_id) FROM outlet_records
    WHERE outlet_id IN (SELECT outlet_id FROM outlets JOIN first_tenant USING (retail_id))
    UNION ALL
    SELECT 'transaction_master', count(*), count(DISTINCT transaction_id)
    FROM pos_transactions JOIN first_tenant USING (retail_id)
)
