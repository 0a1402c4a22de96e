SELECT transaction_id, line_number, item_id, quantity, CAST(unit_price AS DOUBLE) AS unit_price,
       concat_ws(',',
           if(retail_id IS NULL, 'no_header', NULL),
           if(retail_id IS NOT NULL AND sold_at IS NULL, 'no_date', NULL),
           if(item_id IS NULL, 'no_item', NULL),
           if(item_id IS NOT NULL AND row_version IS NULL, 'unknown_item', NULL),
           if(quantity <> 0, NULL, 'bad_quantity'),
           if(lines.unit_price >= 0, NULL, 'bad_price')) AS reasons
FROM lines LEFT JOIN headers USING (transaction_id) LEFT JOIN items USING (item_id)
WHERE reasons <> ''
