-- Every request of the reviewed minute numbered newest first.
SELECT row_number() OVER (ORDER BY time DESC, host NULLS LAST, time_bucket NULLS LAST, method NULLS LAST, url NULLS LAST, response NULLS LAST, bytes NULLS LAST, referer NULLS LAST, useragent NULLS LAST, latency NULLS LAST) AS rank,
       host, time, time_bucket, method, url, response, bytes, referer, useragent, latency
FROM log_store WHERE time >= TIMESTAMPTZ '2025-01-20 14:07:00+00:00' AND time < TIMESTAMPTZ '2025-01-20 14:08:00+00:00' ORDER BY rank
