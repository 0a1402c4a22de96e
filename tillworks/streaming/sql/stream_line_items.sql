SELECT transaction_id, line_number, retail_id, outlet_id, business_date, item_id,
       CAST(net AS DOUBLE) AS net_sales
FROM lines JOIN headers USING (transaction_id)
WHERE lines.posted_at BETWEEN headers.posted_at - INTERVAL 24 HOUR
                          AND headers.posted_at + INTERVAL 24 HOUR
