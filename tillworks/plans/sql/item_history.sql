WITH saves AS (
    SELECT *, (manufacturer_id, category, list_price) AS state
    FROM item_records WHERE updated_at IS NOT NULL
    QUALIFY row_version = max(row_version) OVER (PARTITION BY item_id, updated_at)
), openings AS (
    FROM saves
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY item_id ORDER BY updated_at)
)
SELECT item_id, CAST(row_number() OVER history AS INTEGER) AS version_number,
       updated_at AS valid_from, lead(updated_at) OVER history AS valid_to, manufacturer_id,
       category, CAST(list_price AS DOUBLE) AS list_price
FROM openings
WINDOW history AS (PARTITION BY item_id ORDER BY updated_at)
