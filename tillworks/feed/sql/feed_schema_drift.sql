WITH fields AS (
    SELECT msg_ts, field.key AS field_name, field.type AS kind, field.value AS value
    FROM delivered_records, json_each(document) field
    WHERE json_type(document) = 'OBJECT' AND try(decode(msg_value)) IS NOT NULL
    QUALIFY field.id = max(field.id) OVER (PARTITION BY msg_partition, msg_offset, field.key)
)
SELECT field_name,
       CASE WHEN kind IN ('NULL', 'BOOLEAN', 'ARRAY', 'OBJECT') THEN lower(kind)
            WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind <> 'DOUBLE' AND try_cast(value ->> '$' AS INTEGER) IS NOT NULL THEN 'int'
            ELSE 'number' END AS json_type,
       field_name IN ('city', 'country', 'locations', 'count') AS declared,
       count(*) AS n_messages, min(msg_ts) AS first_seen, max(msg_ts) AS last_seen
FROM fields
GROUP BY ALL
