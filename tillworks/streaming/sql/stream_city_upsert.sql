SELECT country, city, locations, count, msg_ts AS last_ts,
       count(*) OVER (PARTITION BY country, city) AS n_messages
FROM delivered_records
WHERE city IS NOT NULL AND country IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY country, city ORDER BY msg_ts DESC, msg_partition DESC, msg_offset DESC)
