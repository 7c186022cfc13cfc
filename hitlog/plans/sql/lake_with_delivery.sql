-- The lake after the record dump was added to the stored rows, with UTC date and hour.
WITH @parsed_messages@,
rows AS (
    SELECT host, time, time_bucket, method, url, response, bytes, referer, useragent, latency FROM log_store
    UNION ALL
    SELECT host, time, time_bucket, method, url, response, bytes, referer, useragent, latency FROM parsed_messages
)
SELECT *, CAST(time AT TIME ZONE 'UTC' AS DATE) AS log_date, CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS log_hour
FROM rows
