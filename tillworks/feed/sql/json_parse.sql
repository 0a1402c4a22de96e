SELECT topic, msg_partition, msg_offset, json, city, country, locations, count,
       coalesce(regexp_full_match(json, '[ \t\r\n]*'), true) AS data_is_null
FROM feed_records
WHERE topic IS NOT NULL
