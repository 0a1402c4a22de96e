SELECT returned.transaction_id, returned.line_number, returned.item_id,
       bought.transaction_id AS purchase_id, bought.line_number AS purchase_line,
       CAST(returned.business_date - bought.business_date AS INTEGER) AS days_held
FROM (FROM sales WHERE quantity < 0) returned
LEFT JOIN purchases bought
    ON bought.retail_id = returned.retail_id AND bought.customer_id = returned.customer_id
    AND bought.item_id = returned.item_id AND bought.transaction_id <> returned.transaction_id
    AND bought.sold_at BETWEEN returned.sold_at - INTERVAL 720 HOUR AND returned.sold_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY returned.transaction_id, returned.line_number
    ORDER BY bought.sold_at DESC, bought.transaction_id DESC, bought.line_number DESC)
