WITH versions AS (
    FROM item_records WHERE updated_at IS NOT NULL
    QUALIFY row_version = max(row_version) OVER (PARTITION BY item_id, updated_at)
)
SELECT transaction_id, line_number, sales.item_id, CAST(unit_price AS DOUBLE) AS unit_price,
       row_version, CAST(list_price AS DOUBLE) AS list_price,
       CAST(sales.unit_price - versions.list_price AS DOUBLE) AS price_gap
FROM sales ASOF LEFT JOIN versions ON sales.item_id = versions.item_id AND sold_at >= updated_at
