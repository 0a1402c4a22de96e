WITH RECURSIVE labels AS (
    SELECT DISTINCT item_id, trim(barcode, ' ') AS code
    FROM item_records WHERE trim(trim(barcode, ' '), '0') <> ''
), reach AS (
    SELECT item_id, item_id AS other_id FROM items
    UNION
    SELECT reach.item_id, there.item_id
    FROM reach JOIN labels here ON here.item_id = other_id JOIN labels there USING (code)
), members AS (
    SELECT item_id, min(other_id) AS group_id FROM reach GROUP BY item_id
)
SELECT item_id, group_id, group_size, n_barcodes
FROM members JOIN (
    SELECT group_id, count(DISTINCT item_id) AS group_size, count(DISTINCT code) AS n_barcodes
    FROM members LEFT JOIN labels USING (item_id) GROUP BY group_id
) USING (group_id)
