-- The ingest table: every record parsed, with raw text and UTC date and hour partitions.
WITH @parsed_messages@
SELECT host, time, time_bucket, method, url, response, bytes, referer, useragent, latency, raw,
       CAST(time AT TIME ZONE 'UTC' AS DATE) AS log_date, CAST(hour(time AT TIME ZONE 'UTC') AS INTEGER) AS log_hour
FROM parsed_messages
