WITH versions AS (
    FROM outlet_records WHERE updated_at IS NOT NULL
    QUALIFY row_version = max(row_version) OVER (PARTITION BY outlet_id, updated_at)
)
SELECT month, versions.org_id AS org_then, outlets.org_id AS org_now,
       count(DISTINCT headers.outlet_id) AS n_outlets, count(*) AS n_transactions,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_amount
FROM headers
ASOF JOIN versions ON headers.outlet_id = versions.outlet_id AND sold_at >= versions.updated_at
JOIN outlets ON outlets.outlet_id = headers.outlet_id
WHERE versions.org_id IS DISTINCT FROM outlets.org_id
GROUP BY ALL
