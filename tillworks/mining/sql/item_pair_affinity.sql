WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY item_id) AS freq FROM basket_entries
), pairs AS (
    SELECT own.item_id, other.item_id AS partner_id, own.freq, other.freq AS partner_freq,
           count(*) AS n_baskets
    FROM entries own JOIN entries other USING (transaction_id)
    WHERE own.item_id <> other.item_id GROUP BY ALL HAVING count(*) >= 2
)
SELECT item_id, partner_id,
       CAST(row_number() OVER (PARTITION BY item_id ORDER BY n_baskets DESC, partner_id)
            AS INTEGER) AS partner_rank,
       n_baskets, n_baskets / freq AS confidence,
       confidence / (partner_freq / (SELECT count(DISTINCT transaction_id) FROM entries)) AS lift
FROM pairs
QUALIFY partner_rank <= 5
