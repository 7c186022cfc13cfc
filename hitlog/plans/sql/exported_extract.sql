-- Stored rows after a round trip through a CSV extract: empty text is NULL, latency a double.
SELECT nullif(host, '') AS host, time, nullif(time_bucket, '') AS time_bucket, nullif(method, '') AS method,
       nullif(url, '') AS url, nullif(response, '') AS response, bytes, nullif(referer, '') AS referer,
       nullif(useragent, '') AS useragent, CAST(latency AS DOUBLE) AS latency
FROM log_store
