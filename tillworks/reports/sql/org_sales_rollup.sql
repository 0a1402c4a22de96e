WITH RECURSIVE above AS (
    SELECT outlet_id, org_id, parent_id FROM outlets JOIN org_units USING (org_id)
    UNION
    SELECT outlet_id, unit.org_id, unit.parent_id
    FROM above JOIN org_units unit ON unit.org_id = above.parent_id
)
SELECT org_id, month, count(DISTINCT outlet_id) AS n_outlets, count(*) AS n_transactions,
       count(DISTINCT customer_id) AS n_customers,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_amount
FROM headers JOIN above USING (outlet_id)
WHERE sold_at IS NOT NULL
GROUP BY ALL
