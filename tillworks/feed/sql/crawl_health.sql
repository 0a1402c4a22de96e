WITH calls AS (
    SELECT *, CAST(date_trunc('week', fetched_at) AS DATE) AS week_start,
           try_cast(body AS JSON) -> '$.results' AS results,
           CASE WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status NOT BETWEEN 200 AND 299 THEN 'refused'
                WHEN json_type(results) = 'ARRAY' THEN 'ok' ELSE 'unreadable' END AS outcome
    FROM api_responses
), records AS (
    SELECT week_start, sum(n) AS n
    FROM (SELECT week_start, url, max(json_array_length(results)) AS n
          FROM calls WHERE outcome = 'ok' GROUP BY ALL)
    GROUP BY ALL
)
SELECT week_start, count(DISTINCT url) AS n_pages, count(*) AS n_calls,
       count(*) FILTER (outcome = 'timeout') AS n_timeouts,
       count(*) FILTER (outcome = 'refused') AS n_refused,
       count(*) FILTER (outcome = 'unreadable') AS n_unreadable,
       n_pages - count(DISTINCT url) FILTER (outcome = 'ok') AS n_pages_missed,
       CAST(coalesce(max(n), 0) AS BIGINT) AS n_records
FROM calls LEFT JOIN records USING (week_start)
GROUP BY week_start
