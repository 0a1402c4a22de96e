WITH traffic AS (
    SELECT outlet_id, business_date, dayofweek(business_date) AS weekday, count(*) AS n_transactions
    FROM headers WHERE outlet_id IS NOT NULL AND sold_at IS NOT NULL GROUP BY ALL
), norms AS (
    SELECT outlet_id, weekday, median(n_transactions) AS usual,
           mad(CAST(n_transactions AS DOUBLE)) AS spread
    FROM traffic GROUP BY ALL HAVING count(*) >= 8
)
SELECT outlet_id, business_date, n_transactions, usual, spread,
       (n_transactions - usual) / (1.4826 * greatest(spread, 1)) AS score
FROM traffic JOIN norms USING (outlet_id, weekday)
WHERE abs(score) > 3.5
