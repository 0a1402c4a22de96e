WITH judged AS (
    SELECT *, CASE
        WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty'
        WHEN try(decode(msg_value)) IS NULL OR json_type(document) IS DISTINCT FROM 'OBJECT'
            THEN 'malformed'
        WHEN city IS NULL OR country IS NULL OR (document ->> '$.locations') IS NULL
            OR (document ->> '$.count') IS NULL THEN 'missing_field'
        WHEN json_type(document, '$.city') <> 'VARCHAR' OR locations IS NULL
            OR json_type(document, '$.country') <> 'VARCHAR' OR count IS NULL THEN 'wrong_type'
        WHEN locations < 0 OR count < 0 THEN 'negative'
        ELSE 'ok' END AS outcome
    FROM delivered_records
)
SELECT msg_partition, msg_offset, outcome, if(outcome = 'ok', city, NULL) AS city,
       if(outcome = 'ok', country, NULL) AS country
FROM judged
