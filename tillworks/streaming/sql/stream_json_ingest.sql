SELECT city, country, locations, count FROM fetched_records
