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
), splits AS (
    SELECT *, list_filter(members, lambda item: item <> consequent) AS rest
    FROM (SELECT *, unnest(members) AS consequent FROM itemsets)
)
SELECT array_to_string(rest, ',') AS antecedent, consequent, splits.freq / splits.n AS support,
       splits.freq / given.freq AS confidence, confidence / (alone.freq / splits.n) AS lift
FROM splits
JOIN itemsets given ON given.members = rest
JOIN itemsets alone ON alone.members = [consequent]
WHERE 5 * splits.freq >= given.freq
