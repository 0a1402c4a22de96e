SELECT msg_partition, lag(msg_offset) OVER in_order + 1 AS first_missing,
       msg_offset - 1 AS last_missing, last_missing - first_missing + 1 AS n_missing,
       lag(msg_ts) OVER in_order AS ts_before, msg_ts AS ts_after
FROM topic_messages WHERE topic = 'test'
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY n_missing > 0
