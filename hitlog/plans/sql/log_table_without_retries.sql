-- The log table with one row for each distinct payload of a dated record; undated records all stay.
WITH @parsed_messages@,
numbered AS (
    SELECT p.*, row_number() OVER (PARTITION BY m.value ORDER BY m."offset") AS copy
    FROM parsed_messages p JOIN log_messages m ON m."partition" = p."partition" AND m."offset" = p."offset"
)
SELECT host, time, time_bucket, method, url, response, bytes, referer, useragent, latency, raw,
       CAST(time AT TIME ZONE 'UTC' AS DATE) AS log_date, CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS log_hour
FROM numbered WHERE time IS NULL OR copy = 1
