SELECT city, country, locations, count, count(response_id) AS n_fetched,
       count(topic) AS n_delivered, if(n_delivered < n_fetched, 'lost', 'extra') AS verdict
FROM (FROM fetched_records UNION ALL FROM delivered_records)
WHERE coalesce(city, country) IS NOT NULL OR coalesce(locations, count) IS NOT NULL
GROUP BY city, country, locations, count
HAVING n_fetched <> n_delivered
