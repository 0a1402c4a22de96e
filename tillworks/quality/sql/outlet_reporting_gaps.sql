WITH days AS (
    SELECT DISTINCT retail_id, outlet_id, business_date AS day
    FROM headers WHERE outlet_id IS NOT NULL AND sold_at IS NOT NULL
), expected AS (
    SELECT retail_id, outlet_id,
           CAST(unnest(generate_series(min(day), (SELECT max(day) FROM days), INTERVAL 1 DAY))
                AS DATE) AS day
    FROM days GROUP BY retail_id, outlet_id
), silent AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY retail_id, outlet_id ORDER BY day)
                         AS INTEGER) AS spell
    FROM (FROM expected EXCEPT FROM days)
)
SELECT retail_id, outlet_id, min(day) AS gap_start, max(day) AS gap_end,
       CAST(count(*) AS INTEGER) AS n_days, max(day) = (SELECT max(day) FROM days) AS still_silent
FROM silent
GROUP BY retail_id, outlet_id, spell
HAVING count(*) >= 2
