SELECT 'transaction_pk' AS rule_name, count(*) AS n_checked,
       count(*) FILTER (copies > 1) AS n_violations
FROM (SELECT count(*) OVER (PARTITION BY transaction_id) AS copies FROM pos_transactions)
UNION ALL
SELECT 'transaction_retailer_fk', count(*),
       count(*) FILTER (retail_id IS NOT NULL
                        AND retail_id NOT IN (SELECT retail_id FROM retailers))
FROM pos_transactions
UNION ALL
SELECT 'transaction_outlet_fk', count(*),
       count(*) FILTER (outlet_id IS NOT NULL
                        AND outlet_id NOT IN (SELECT outlet_id FROM outlet_records))
FROM pos_transactions
UNION ALL
SELECT 'sold_at_not_null', count(*),
       count(*) FILTER (sold_at IS NULL)
FROM pos_transactions
UNION ALL
SELECT 'posted_after_sold', count(*),
       count(*) FILTER (posted_at < sold_at)
FROM pos_transactions
UNION ALL
SELECT 'line_pk', count(*),
       count(*) FILTER (copies > 1)
FROM (SELECT count(*) OVER (PARTITION BY transaction_id, line_number) AS copies FROM pos_lines)
UNION ALL
SELECT 'line_transaction_fk', count(*),
       count(*) FILTER (transaction_id IS NOT NULL
                        AND transaction_id NOT IN (SELECT transaction_id FROM pos_transactions))
FROM pos_lines
UNION ALL
SELECT 'line_item_fk', count(*),
       count(*) FILTER (item_id IS NOT NULL
                        AND item_id NOT IN (SELECT item_id FROM item_records))
FROM pos_lines
UNION ALL
SELECT 'price_not_negative', count(*),
       count(*) FILTER (unit_price < 0)
FROM pos_lines
UNION ALL
SELECT 'item_manufacturer_fk', count(*),
       count(*) FILTER (manufacturer_id IS NOT NULL
                        AND manufacturer_id NOT IN (SELECT manufacturer_id FROM manufacturer_records))
FROM item_records
