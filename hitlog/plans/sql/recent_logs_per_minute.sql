-- The ten newest requests of every minute of the stored log.
SELECT * FROM (
    SELECT date_trunc('minute', time) AS time_minute,
           CAST(row_number() OVER (PARTITION BY date_trunc('minute', time) ORDER BY time DESC, host NULLS LAST, time_bucket NULLS LAST, method NULLS LAST, url NULLS LAST, response NULLS LAST, bytes NULLS LAST, referer NULLS LAST, useragent NULLS LAST, latency NULLS LAST) AS INTEGER) AS rank,
           host, time, time_bucket, method, url, response, bytes, referer, useragent, latency
    FROM log_store WHERE time IS NOT NULL)
WHERE rank <= 10
