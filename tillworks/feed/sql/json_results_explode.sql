SELECT response_id, CAST(position AS INTEGER) AS position, fetched_at, city, country, locations,
       count
FROM fetched_records
