SELECT retail_id, days_late, count(*) AS n_transactions,
       CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS total_amount,
       max(share) AS share_arrived
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY retail_id ORDER BY days_late) AS share
    FROM (SELECT *, CAST(CAST(posted_at AS DATE) - business_date AS INTEGER) AS days_late
          FROM headers WHERE sold_at IS NOT NULL)
)
GROUP BY ALL
