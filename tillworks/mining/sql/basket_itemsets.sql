WITH RECURSIVE baskets AS (
    SELECT count(DISTINCT transaction_id) AS n FROM basket_entries
), occurrences AS (
    SELECT transaction_id, [item_id] AS members, count(*) OVER (PARTITION BY item_id) AS freq, n
    FROM basket_entries, baskets
    UNION ALL
    SELECT transaction_id, list_append(members, item_id),
           count(*) OVER (PARTITION BY members, item_id), n
    FROM occurrences JOIN basket_entries USING (transaction_id)
    WHERE 250 * freq >= n AND item_id > members[-1]
), itemsets AS (
    SELECT DISTINCT members, freq, n FROM occurrences WHERE 250 * freq >= n
)
SELECT array_to_string(members, ',') AS items, CAST(len(members) AS INTEGER) AS size, freq
FROM itemsets
