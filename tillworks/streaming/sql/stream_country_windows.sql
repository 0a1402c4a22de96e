SELECT country, CAST(msg_ts AS DATE) - CAST(days_back AS INTEGER) AS window_start,
       count(*) AS n_records, CAST(coalesce(sum(locations), 0) AS BIGINT) AS total_locations,
       max(count) AS max_count
FROM delivered_records, range(7) AS days(days_back)
WHERE country IS NOT NULL
GROUP BY ALL
