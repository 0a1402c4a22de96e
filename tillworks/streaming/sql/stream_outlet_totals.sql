SELECT headers.retail_id, outlet_id, business_date, org_id, count(*) AS n_transactions,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_amount
FROM headers LEFT JOIN outlets USING (outlet_id)
GROUP BY ALL
