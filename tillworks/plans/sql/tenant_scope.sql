SELECT transaction_id, retail_id, outlet_id, customer_id, business_date,
       lower(nullif(trim(status, ' '), '')) AS status, CAST(total_amount AS DOUBLE) AS total_amount,
       (SELECT count(*) FROM lines WHERE lines.transaction_id = headers.transaction_id) AS n_lines
FROM headers JOIN first_tenant USING (retail_id)
