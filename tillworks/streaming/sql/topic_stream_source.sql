SELECT msg_partition, count(*) AS n_messages, min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset, last_offset - first_offset + 1 - n_messages AS n_missing,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS n_bytes, max(msg_ts) AS last_ts
FROM topic_messages
WHERE topic = 'test'
GROUP BY msg_partition
