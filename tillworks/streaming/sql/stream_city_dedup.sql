SELECT DISTINCT city, country, locations, count
FROM delivered_records
WHERE coalesce(city, country) IS NOT NULL OR coalesce(locations, count) IS NOT NULL
