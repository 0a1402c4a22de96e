SELECT topic, msg_partition, msg_offset, json, encode(json) = msg_value AS valid_utf8
FROM message_texts
