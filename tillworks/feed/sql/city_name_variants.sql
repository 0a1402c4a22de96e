WITH spellings AS (
    SELECT country, city, count(*) AS n_records,
           strip_accents(lower(trim(regexp_replace(city, '[\s\pZ]+', ' ', 'g')))) AS plain
    FROM delivered_records WHERE country IS NOT NULL AND city IS NOT NULL
    GROUP BY country, city
)
SELECT country, city,
       first(city) OVER (PARTITION BY country, plain ORDER BY n_records DESC, city) AS usual_name,
       n_records
FROM spellings
QUALIFY city <> usual_name
