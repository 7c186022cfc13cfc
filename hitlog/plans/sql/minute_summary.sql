-- Requests, errors and mean latency per minute over the stored rows and the record dump together.
WITH @parsed_messages@,
rows AS (
    SELECT time, response, latency FROM log_store
    UNION ALL
    SELECT time, response, latency FROM parsed_messages
)
SELECT date_trunc('minute', time) AS time_minute,
       count(*) AS requests,
       count(*) FILTER (WHERE TRY_CAST(regexp_extract(response, '^\s*([+-]?\d+)\s*$', 1) AS DOUBLE) >= 400) AS errors,
       avg(latency) AS avg_latency
FROM rows WHERE time IS NOT NULL GROUP BY 1
