SELECT city, country, locations, count,
       coalesce(regexp_full_match(json, '[ \t\r\n]*'), true) AS data_is_null
FROM delivered_records
